-- Trips whose line has vertices but fewer than two distinct positions.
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
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, datetime
                                 ORDER BY indx, lon ASC NULLS FIRST, lat ASC NULLS FIRST) AS k
    FROM segmented WHERE indx IS NOT NULL
  ) d WHERE k = 1
), trips AS (
  SELECT device_id, group_id FROM kept GROUP BY device_id, group_id HAVING count(*) >= 2
), vertices AS (
  SELECT kept.device_id, kept.group_id, kept.datetime, lon, lat, indx
  FROM kept JOIN trips USING (device_id, group_id)
  WHERE lon IS NOT NULL AND lat IS NOT NULL AND datetime IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat)
)
SELECT device_id, CAST(group_id AS BIGINT) AS group_id
FROM vertices
GROUP BY device_id, group_id
HAVING count(DISTINCT (lon, lat)) < 2
