-- needs: fct_trips
SELECT source_month, member_casual, count(*) AS trip_count,
       count(*) FILTER (WHERE start_station_key = 'unknown') AS unknown_start_trips,
       (count(*) FILTER (WHERE start_station_key = 'unknown')) / count(*) AS unknown_start_share,
       count(*) FILTER (WHERE end_station_key = 'unknown') AS unknown_end_trips,
       count(*) FILTER (WHERE duration_is_valid) AS valid_duration_trip_count,
       count(*) FILTER (WHERE rideable_type = 'electric_bike') AS electric_trip_count
FROM fct_trips GROUP BY ALL
