-- Fixes of the two spellings of the busiest logger, with exact epoch seconds.
SELECT indx, device_id, datetime,
       CAST(CAST(epoch_us(datetime) AS DECIMAL(18,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(18,6)) AS epoch_s,
       lon, lat
FROM gnss_fixes
WHERE device_id IN ('TRK00000000004417', 'trk00000000004417')
