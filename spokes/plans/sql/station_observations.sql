-- needs: stg_trips
SELECT start_station_id AS historical_station_id, start_station_name AS observed_station_name,
       started_at AS observed_at, 'start' AS endpoint
FROM stg_trips WHERE start_station_id IS NOT NULL
UNION ALL
SELECT end_station_id, end_station_name, ended_at, 'end'
FROM stg_trips WHERE end_station_id IS NOT NULL
