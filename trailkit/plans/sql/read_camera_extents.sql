-- Cameras whose extent text is one closed JSON object with numeric, ordered bounds.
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
)
SELECT camera_id, xmin, ymin, xmax, ymax, ortho_width, ortho_height
FROM ext WHERE xmin < xmax AND ymin < ymax
