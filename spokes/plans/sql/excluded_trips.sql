-- needs: distinct_staged_trips
SELECT *, CASE WHEN ride_id IS NULL THEN 'missing_ride_id' ELSE 'unparseable_start' END AS reason
FROM distinct_staged_trips
WHERE ride_id IS NULL OR started_at IS NULL
