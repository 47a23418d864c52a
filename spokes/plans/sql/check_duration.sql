-- needs: fct_trips
SELECT ride_id, duration_seconds, valid_duration_seconds, duration_is_valid
FROM fct_trips
WHERE duration_is_valid IS NULL
   OR (duration_is_valid AND (valid_duration_seconds IS NULL OR duration_seconds IS NULL OR duration_seconds <= 0
                              OR duration_seconds > 86400 OR valid_duration_seconds <> duration_seconds))
   OR (NOT duration_is_valid AND (valid_duration_seconds IS NOT NULL OR coalesce(duration_seconds BETWEEN 1 AND 86400, false)))
