-- Distinct detections inside their camera frame with sane confidence, class tidied.
SELECT DISTINCT d.detection_id, d.camera_id, d.frame_ts, d.frame_no, d.track_id,
       lower(regexp_replace(d.object_class, '^\s+|\s+$', '', 'g')) AS object_class,
       d.confidence, d.px, d.py, d.bbox_w, d.bbox_h
FROM detections d JOIN cameras c USING (camera_id)
WHERE d.frame_ts IS NOT NULL AND d.px IS NOT NULL AND d.py IS NOT NULL
  AND d.px >= 0 AND d.px < c.frame_width AND d.py >= 0 AND d.py < c.frame_height
  AND (d.confidence IS NULL OR (d.confidence >= 0 AND d.confidence <= 1))
