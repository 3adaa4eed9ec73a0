-- 1 where a fix starts a trip: first of its device, unknown gap, or a gap over 300 s.
SELECT indx, device_id, datetime,
       CAST(CASE WHEN rn = 1 OR datetime IS NULL OR prev_dt IS NULL
                   OR epoch_us(datetime) - epoch_us(prev_dt) > 300000000 THEN 1 ELSE 0 END AS INTEGER) AS flag
FROM (
  SELECT *, lag(datetime) OVER w AS prev_dt, row_number() OVER w AS rn
  FROM gnss_fixes WHERE device_id IS NOT NULL
  WINDOW w AS (PARTITION BY device_id
               ORDER BY indx ASC NULLS LAST, datetime ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST)
) t
WHERE indx IS NOT NULL
