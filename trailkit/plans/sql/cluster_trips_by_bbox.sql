-- Every trip with the box of its vertices (NULL when it has none).
WITH ordered AS (
  SELECT *, lag(datetime) OVER wi AS prev_dt, row_number() OVER wi AS rn
  FROM gnss_fixes WHERE device_id IS NOT NULL
  WINDOW wi AS (PARTITION BY device_id
                ORDER BY indx ASC NULLS LAST, datetime ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST)
), flagged AS (
  SELECT *, CASE WHEN rn = 1 OR datetime IS NULL OR prev_dt IS NULL
                   OR epoch_us(datetime) - epoch_us(prev_dt) > 300000000 THEN 1 ELSE 0 END AS flag
  FROM ordered
), segmented AS (
  SELECT *, CAST(sum(flag) OVER (PARTITION BY device_id ORDER BY datetime ASC NULLS LAST
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS group_id
  FROM flagged
), labelled AS (
  SELECT *, regexp_replace(md5(device_id || '|' || CAST(group_id AS VARCHAR)),
                           '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\1-\2-\3-\4-\5') AS ident
  FROM segmented WHERE indx IS NOT NULL
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, datetime
                                 ORDER BY indx, lon ASC NULLS FIRST, lat ASC NULLS FIRST) AS k
    FROM labelled
  ) d WHERE k = 1
), trips AS (
  SELECT device_id, group_id, min(ident) AS trip_id, min(datetime) AS start_date, max(datetime) AS end_date,
         count(*) AS n_points, min(indx) AS min_point_id, max(indx) AS max_point_id
  FROM kept GROUP BY device_id, group_id HAVING count(*) >= 2
), boxes AS (
  SELECT t.device_id, t.group_id, t.trip_id,
         min(k.lon) FILTER (WHERE k.lon IS NOT NULL AND k.lat IS NOT NULL AND k.datetime IS NOT NULL AND NOT isnan(k.lon) AND NOT isnan(k.lat)) AS min_x,
         min(k.lat) FILTER (WHERE k.lon IS NOT NULL AND k.lat IS NOT NULL AND k.datetime IS NOT NULL AND NOT isnan(k.lon) AND NOT isnan(k.lat)) AS min_y,
         max(k.lon) FILTER (WHERE k.lon IS NOT NULL AND k.lat IS NOT NULL AND k.datetime IS NOT NULL AND NOT isnan(k.lon) AND NOT isnan(k.lat)) AS max_x,
         max(k.lat) FILTER (WHERE k.lon IS NOT NULL AND k.lat IS NOT NULL AND k.datetime IS NOT NULL AND NOT isnan(k.lon) AND NOT isnan(k.lat)) AS max_y
  FROM trips t JOIN kept k USING (device_id, group_id)
  GROUP BY t.device_id, t.group_id, t.trip_id
)
SELECT device_id, CAST(group_id AS BIGINT) AS group_id, trip_id, min_x, min_y, max_x, max_y FROM boxes
