-- Trips of two or more fixes, and the fixes in them, for several gap limits.
WITH ordered AS (
  SELECT *, lag(datetime) OVER wi AS prev_dt, row_number() OVER wi AS rn
  FROM gnss_fixes WHERE device_id IS NOT NULL
  WINDOW wi AS (PARTITION BY device_id
                ORDER BY indx ASC NULLS LAST, datetime ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST)
), limits AS (
  SELECT unnest([60, 120, 300, 600, 1800]) AS max_gap_s
), flagged AS (
  SELECT o.*, l.max_gap_s,
         CASE WHEN rn = 1 OR datetime IS NULL OR prev_dt IS NULL
                OR epoch_us(datetime) - epoch_us(prev_dt) > l.max_gap_s * 1000000 THEN 1 ELSE 0 END AS flag
  FROM ordered o, limits l
), segmented AS (
  SELECT *, sum(flag) OVER (PARTITION BY max_gap_s, device_id ORDER BY datetime ASC NULLS LAST
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS group_id
  FROM flagged
), kept AS (
  SELECT DISTINCT max_gap_s, device_id, datetime, group_id FROM segmented WHERE indx IS NOT NULL
), trips AS (
  SELECT max_gap_s, device_id, group_id, count(*) AS n FROM kept GROUP BY ALL HAVING count(*) >= 2
)
SELECT CAST(max_gap_s AS INTEGER) AS max_gap_s, count(*) AS n_trips, CAST(sum(n) AS BIGINT) AS n_points
FROM trips GROUP BY max_gap_s
