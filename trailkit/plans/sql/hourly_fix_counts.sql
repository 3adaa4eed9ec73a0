-- Fixes and distinct devices per hour of fix time.
SELECT date_trunc('hour', datetime) AS hour, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices
FROM gnss_fixes
WHERE datetime IS NOT NULL
GROUP BY 1
