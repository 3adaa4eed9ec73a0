-- Per-device sessions by time alone: a new session after more than 300 s of silence.
SELECT device_id, min(datetime) AS session_start, max(datetime) AS session_end, count(*) AS n_fixes
FROM (
  SELECT *, sum(s) OVER (PARTITION BY device_id ORDER BY datetime
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
  FROM (
    SELECT device_id, datetime,
           CASE WHEN lag(datetime) OVER (PARTITION BY device_id ORDER BY datetime) IS NULL
                  OR epoch_us(datetime) - epoch_us(lag(datetime) OVER (PARTITION BY device_id ORDER BY datetime)) > 300000000
                THEN 1 ELSE 0 END AS s
    FROM gnss_fixes
    WHERE device_id IS NOT NULL AND datetime IS NOT NULL
  ) a
) b
GROUP BY device_id, session_no
