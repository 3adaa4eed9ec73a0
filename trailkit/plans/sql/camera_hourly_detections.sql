-- Detections and tracked objects per camera, hour and tidy class.
SELECT camera_id, date_trunc('hour', frame_ts) AS hour,
       lower(regexp_replace(object_class, '^\s+|\s+$', '', 'g')) AS object_class,
       count(DISTINCT detection_id) AS n_detections, count(DISTINCT track_id) AS n_tracks
FROM detections
WHERE frame_ts IS NOT NULL
GROUP BY 1, 2, 3
