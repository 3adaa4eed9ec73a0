-- Per device: rows, rows over 600 s late, rows received before their fix time, worst delay.
SELECT device_id, count(*) AS n_rows,
       count(*) FILTER (WHERE delay_us > 600000000) AS n_late,
       count(*) FILTER (WHERE delay_us < 0) AS n_early,
       CAST(CAST(max(delay_us) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS max_delay_s
FROM (
  SELECT device_id, epoch_us(recv_time) - epoch_us(datetime) AS delay_us
  FROM gnss_fixes
  WHERE device_id IS NOT NULL AND datetime IS NOT NULL
) t
GROUP BY device_id
