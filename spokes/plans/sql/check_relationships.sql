-- needs: fct_trips, dim_station, dim_date, mart_station_demand
SELECT 'fct_trips' AS table_name, 'start_station_key' AS column_name, start_station_key AS value, count(*) AS child_rows
FROM fct_trips WHERE start_station_key IS NOT NULL AND start_station_key NOT IN (SELECT station_key FROM dim_station WHERE station_key IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'fct_trips', 'end_station_key', end_station_key, count(*) FROM fct_trips
WHERE end_station_key IS NOT NULL AND end_station_key NOT IN (SELECT station_key FROM dim_station WHERE station_key IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'fct_trips', 'start_date_key', CAST(start_date_key AS VARCHAR), count(*) FROM fct_trips
WHERE start_date_key IS NOT NULL AND start_date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL) GROUP BY 3
UNION ALL SELECT 'mart_station_demand', 'station_key', station_key, count(*) FROM mart_station_demand
WHERE station_key IS NOT NULL AND station_key NOT IN (SELECT station_key FROM dim_station WHERE station_key IS NOT NULL) GROUP BY 3
