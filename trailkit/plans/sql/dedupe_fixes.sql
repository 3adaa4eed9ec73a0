-- One fix per (device_id, datetime), NULL being one value: the lowest index;
-- remaining ties go to the smallest other columns, NULLs first.
SELECT indx, device_id, datetime, lon, lat, alt_m, speed_kmh, heading_deg, hdop, sats, fix_type, recv_time
FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, datetime ORDER BY indx ASC NULLS LAST, lon ASC NULLS FIRST, lat ASC NULLS FIRST,
           alt_m ASC NULLS FIRST, speed_kmh ASC NULLS FIRST, heading_deg ASC NULLS FIRST, hdop ASC NULLS FIRST,
           sats ASC NULLS FIRST, fix_type ASC NULLS FIRST, recv_time ASC NULLS FIRST) AS rn
  FROM gnss_fixes
) t
WHERE rn = 1
