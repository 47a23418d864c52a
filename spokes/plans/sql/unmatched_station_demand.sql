-- needs: fct_trips, dim_station
SELECT d.station_key, d.historical_station_name, d.matching_status, count(*) AS trip_count,
       count(f.valid_duration_seconds) AS valid_duration_trip_count,
       count(*) / (SELECT count(*) FROM fct_trips WHERE start_station_key <> 'unknown') AS share_of_known_starts
FROM fct_trips f
JOIN (SELECT DISTINCT station_key, historical_station_name, matching_status FROM dim_station
      WHERE matching_status IN ('unmatched', 'ambiguous')) d ON d.station_key = f.start_station_key
GROUP BY ALL
