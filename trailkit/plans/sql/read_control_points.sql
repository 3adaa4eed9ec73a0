-- Control pairs of cameras whose two files hold only valid lines in equal numbers.
WITH lines AS (
  SELECT camera_id, side, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text
  FROM calib_lines
), data AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY camera_id, side ORDER BY line_no) AS INTEGER) AS n,
         regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?,[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS ok
  FROM lines WHERE length(text) > 0 AND NOT starts_with(text, '#')
), parsed AS (
  SELECT *, TRY_CAST(split_part(text, ',', 1) AS DOUBLE) AS a, TRY_CAST(split_part(text, ',', 2) AS DOUBLE) AS b
  FROM data
), accepted AS (
  SELECT camera_id FROM parsed GROUP BY camera_id
  HAVING bool_and(ok AND isfinite(a) AND isfinite(b))
     AND count(*) FILTER (WHERE side = 'pixel') = count(*) FILTER (WHERE side = 'world')
)
SELECT p.camera_id, p.n AS point_id, p.a AS px, p.b AS py, w.a AS easting, w.b AS northing
FROM parsed p JOIN parsed w ON p.camera_id = w.camera_id AND p.n = w.n AND w.side = 'world'
WHERE p.side = 'pixel' AND p.camera_id IN (SELECT camera_id FROM accepted)
