-- Per device: rows, distinct rows, distinct non-NULL times, rows without a time.
SELECT device_id,
       CAST(sum(n) AS BIGINT) AS n_rows,
       count(*) AS n_distinct_rows,
       count(DISTINCT datetime) AS n_distinct_times,
       CAST(sum(CASE WHEN datetime IS NULL THEN n ELSE 0 END) AS BIGINT) AS n_null_time
FROM (
  SELECT indx, device_id, datetime, lon, lat, alt_m, speed_kmh, heading_deg, hdop, sats, fix_type, recv_time,
         count(*) AS n
  FROM gnss_fixes
  GROUP BY ALL
) t
GROUP BY device_id
