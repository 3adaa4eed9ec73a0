-- Distinct good fixes: keys present, device id at most 255 characters, position absent or whole and in range.
SELECT DISTINCT *
FROM gnss_fixes
WHERE indx IS NOT NULL AND device_id IS NOT NULL AND datetime IS NOT NULL
  AND length(device_id) <= 255
  AND ((lon IS NULL AND lat IS NULL)
       OR (lon IS NOT NULL AND lat IS NOT NULL
           AND lon >= -180 AND lon <= 180 AND lat >= -90 AND lat <= 90
           AND NOT isnan(lon) AND NOT isnan(lat)))
