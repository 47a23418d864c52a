-- needs: fct_trips
SELECT
    start_station_key || '|' || member_casual AS mart_key,
    start_station_key AS station_key,
    member_casual,
    count(*) AS trip_count,
    count(valid_duration_seconds) AS valid_duration_trip_count,
    avg(valid_duration_seconds) AS avg_valid_duration_seconds
FROM fct_trips
GROUP BY ALL
