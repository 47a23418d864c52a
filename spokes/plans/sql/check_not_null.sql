-- needs: stg_stations, dim_station, dim_date, fct_trips, mart_station_demand, mart_usage_patterns, mart_bike_mix
SELECT 'stg_stations' AS table_name, 'station_id' AS column_name, count(*) FILTER (WHERE station_id IS NULL) AS null_rows FROM stg_stations
UNION ALL SELECT 'dim_station', 'station_key', count(*) FILTER (WHERE station_key IS NULL) FROM dim_station
UNION ALL SELECT 'dim_station', 'matching_status', count(*) FILTER (WHERE matching_status IS NULL) FROM dim_station
UNION ALL SELECT 'dim_date', 'date_key', count(*) FILTER (WHERE date_key IS NULL) FROM dim_date
UNION ALL SELECT 'fct_trips', 'ride_id', count(*) FILTER (WHERE ride_id IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'rideable_type', count(*) FILTER (WHERE rideable_type IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'member_casual', count(*) FILTER (WHERE member_casual IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'start_station_key', count(*) FILTER (WHERE start_station_key IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'end_station_key', count(*) FILTER (WHERE end_station_key IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'start_date_key', count(*) FILTER (WHERE start_date_key IS NULL) FROM fct_trips
UNION ALL SELECT 'fct_trips', 'duration_is_valid', count(*) FILTER (WHERE duration_is_valid IS NULL) FROM fct_trips
UNION ALL SELECT 'mart_station_demand', 'mart_key', count(*) FILTER (WHERE mart_key IS NULL) FROM mart_station_demand
UNION ALL SELECT 'mart_station_demand', 'station_key', count(*) FILTER (WHERE station_key IS NULL) FROM mart_station_demand
UNION ALL SELECT 'mart_station_demand', 'member_casual', count(*) FILTER (WHERE member_casual IS NULL) FROM mart_station_demand
UNION ALL SELECT 'mart_usage_patterns', 'mart_key', count(*) FILTER (WHERE mart_key IS NULL) FROM mart_usage_patterns
UNION ALL SELECT 'mart_usage_patterns', 'day_of_week', count(*) FILTER (WHERE day_of_week IS NULL) FROM mart_usage_patterns
UNION ALL SELECT 'mart_usage_patterns', 'start_hour', count(*) FILTER (WHERE start_hour IS NULL) FROM mart_usage_patterns
UNION ALL SELECT 'mart_usage_patterns', 'member_casual', count(*) FILTER (WHERE member_casual IS NULL) FROM mart_usage_patterns
UNION ALL SELECT 'mart_bike_mix', 'mart_key', count(*) FILTER (WHERE mart_key IS NULL) FROM mart_bike_mix
UNION ALL SELECT 'mart_bike_mix', 'rideable_type', count(*) FILTER (WHERE rideable_type IS NULL) FROM mart_bike_mix
UNION ALL SELECT 'mart_bike_mix', 'member_casual', count(*) FILTER (WHERE member_casual IS NULL) FROM mart_bike_mix
