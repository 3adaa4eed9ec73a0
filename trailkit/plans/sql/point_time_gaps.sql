-- Signed seconds since the previous fix of the same device in index order.
SELECT indx, device_id, datetime,
       CAST(CAST(epoch_us(datetime) - epoch_us(prev_dt) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS gap_s
FROM (
  SELECT *, lag(datetime) OVER (PARTITION BY device_id
        ORDER BY indx ASC NULLS LAST, datetime ASC NULLS LAST, lon ASC NULLS LAST, lat ASC NULLS LAST) AS prev_dt
  FROM gnss_fixes WHERE device_id IS NOT NULL
) t
WHERE indx IS NOT NULL
