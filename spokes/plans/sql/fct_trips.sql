-- needs: distinct_staged_trips
SELECT
    ride_id, rideable_type, member_casual, started_at, ended_at,
    CAST(year(started_at) * 10000 + month(started_at) * 100 + day(started_at) AS INTEGER) AS start_date_key,
    coalesce('historical:' || start_station_id, 'unknown') AS start_station_key,
    coalesce('historical:' || end_station_id, 'unknown') AS end_station_key,
    start_station_name, end_station_name,
    start_latitude, start_longitude, end_latitude, end_longitude,
    secs AS duration_seconds,
    coalesce(secs BETWEEN 1 AND 86400, false) AS duration_is_valid,
    CASE WHEN secs BETWEEN 1 AND 86400 THEN secs END AS valid_duration_seconds,
    source_month, source_file
FROM (
    SELECT *,
        CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT) AS secs
    FROM distinct_staged_trips
    WHERE ride_id IS NOT NULL AND started_at IS NOT NULL
)
