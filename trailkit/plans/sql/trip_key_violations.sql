-- Per-device line rows (NULL device kept as one group) whose key a keyed table would reject.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, datetime ORDER BY indx ASC NULLS LAST) AS k
    FROM gnss_fixes
  ) d WHERE k = 1
), candidates AS (
  SELECT device_id, CAST(0 AS BIGINT) AS group_id FROM kept GROUP BY device_id HAVING count(indx) >= 2
)
SELECT device_id, group_id, count(*) AS n_rows,
       CASE WHEN device_id IS NULL THEN 'null_key'
            WHEN length(device_id) > 255 THEN 'too_long'
            ELSE 'duplicate_key' END AS problem
FROM candidates
GROUP BY device_id, group_id
HAVING device_id IS NULL OR length(device_id) > 255 OR count(*) > 1
