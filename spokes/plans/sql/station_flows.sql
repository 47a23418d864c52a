-- needs: fct_trips
SELECT start_station_key, end_station_key, count(*) AS trip_count,
       count(*) FILTER (WHERE member_casual = 'member') AS member_trips,
       count(*) FILTER (WHERE member_casual = 'casual') AS casual_trips,
       start_station_key = end_station_key AND start_station_key <> 'unknown' AS round_trip,
       avg(valid_duration_seconds) AS avg_valid_duration_seconds
FROM fct_trips GROUP BY start_station_key, end_station_key
