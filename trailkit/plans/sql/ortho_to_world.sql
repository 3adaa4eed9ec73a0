-- Orthophoto rings placed on the map from each camera's valid extent.
WITH ext AS (
  SELECT camera_id, ortho_width, ortho_height,
         TRY_CAST(json_extract(extent_json, '$.xmin') AS DOUBLE) AS xmin,
         TRY_CAST(json_extract(extent_json, '$.ymin') AS DOUBLE) AS ymin,
         TRY_CAST(json_extract(extent_json, '$.xmax') AS DOUBLE) AS xmax,
         TRY_CAST(json_extract(extent_json, '$.ymax') AS DOUBLE) AS ymax
  FROM cameras
  WHERE json_valid(extent_json)
    AND json_type(json_extract(extent_json, '$.xmin')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND json_type(json_extract(extent_json, '$.ymin')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND json_type(json_extract(extent_json, '$.xmax')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
    AND json_type(json_extract(extent_json, '$.ymax')) IN ('DOUBLE', 'UBIGINT', 'BIGINT')
), good AS (
  SELECT * FROM ext WHERE xmin < xmax AND ymin < ymax
)
SELECT s.shape_id, s.camera_id,
       CASE WHEN g.camera_id IS NULL THEN NULL ELSE
         list_transform(s.ring, lambda v: CASE WHEN v IS NULL THEN NULL ELSE
           {'x': g.xmin + (v.x + 0.5e0) * ((g.xmax - g.xmin) / g.ortho_width),
            'y': g.ymax - (v.y + 0.5e0) * ((g.ymax - g.ymin) / g.ortho_height)} END)
       END AS ring
FROM shapes s LEFT JOIN good g ON s.camera_id = g.camera_id
WHERE s.space = 'ortho'
