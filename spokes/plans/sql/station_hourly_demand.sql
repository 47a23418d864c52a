-- needs: fct_trips
SELECT start_station_key AS station_key, CAST(hour(started_at) AS BIGINT) AS start_hour, member_casual,
       count(*) AS trip_count, count(valid_duration_seconds) AS valid_duration_trip_count,
       avg(valid_duration_seconds) AS avg_valid_duration_seconds
FROM fct_trips GROUP BY ALL
