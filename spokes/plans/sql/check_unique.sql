-- needs: stg_stations, dim_station, dim_date, fct_trips, mart_station_demand, mart_usage_patterns, mart_bike_mix
SELECT 'stg_stations' AS table_name, 'station_id' AS column_name, station_id AS value, count(*) AS occurrences
FROM stg_stations WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
UNION ALL SELECT 'dim_station', 'station_key', station_key, count(*) FROM dim_station WHERE station_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'dim_date', 'date_key', CAST(date_key AS VARCHAR), count(*) FROM dim_date WHERE date_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'fct_trips', 'ride_id', ride_id, count(*) FROM fct_trips WHERE ride_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'mart_station_demand', 'mart_key', mart_key, count(*) FROM mart_station_demand WHERE mart_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'mart_usage_patterns', 'mart_key', mart_key, count(*) FROM mart_usage_patterns WHERE mart_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'mart_bike_mix', 'mart_key', mart_key, count(*) FROM mart_bike_mix WHERE mart_key IS NOT NULL GROUP BY 3 HAVING count(*) > 1
