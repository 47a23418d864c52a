-- needs: stg_trips
WITH s AS (
    SELECT source_month, count(*) AS total_rows,
           count(*) FILTER (WHERE ride_id IS NULL) AS ride_id,
           count(*) FILTER (WHERE rideable_type IS NULL) AS rideable_type,
           count(*) FILTER (WHERE started_at IS NULL) AS started_at,
           count(*) FILTER (WHERE ended_at IS NULL) AS ended_at,
           count(*) FILTER (WHERE start_station_name IS NULL) AS start_station_name,
           count(*) FILTER (WHERE start_station_id IS NULL) AS start_station_id,
           count(*) FILTER (WHERE end_station_name IS NULL) AS end_station_name,
           count(*) FILTER (WHERE end_station_id IS NULL) AS end_station_id,
           count(*) FILTER (WHERE start_latitude IS NULL) AS start_latitude,
           count(*) FILTER (WHERE start_longitude IS NULL) AS start_longitude,
           count(*) FILTER (WHERE end_latitude IS NULL) AS end_latitude,
           count(*) FILTER (WHERE end_longitude IS NULL) AS end_longitude,
           count(*) FILTER (WHERE member_casual IS NULL) AS member_casual
    FROM stg_trips GROUP BY 1
),
r AS (
    SELECT source_month,
           count(*) FILTER (WHERE ride_id IS NULL) AS ride_id,
           count(*) FILTER (WHERE rideable_type IS NULL) AS rideable_type,
           count(*) FILTER (WHERE started_at IS NULL) AS started_at,
           count(*) FILTER (WHERE ended_at IS NULL) AS ended_at,
           count(*) FILTER (WHERE start_station_name IS NULL) AS start_station_name,
           count(*) FILTER (WHERE start_station_id IS NULL) AS start_station_id,
           count(*) FILTER (WHERE end_station_name IS NULL) AS end_station_name,
           count(*) FILTER (WHERE end_station_id IS NULL) AS end_station_id,
           count(*) FILTER (WHERE start_lat IS NULL) AS start_latitude,
           count(*) FILTER (WHERE start_lng IS NULL) AS start_longitude,
           count(*) FILTER (WHERE end_lat IS NULL) AS end_latitude,
           count(*) FILTER (WHERE end_lng IS NULL) AS end_longitude,
           count(*) FILTER (WHERE member_casual IS NULL) AS member_casual
    FROM raw_trips GROUP BY 1
),
su AS (UNPIVOT s ON ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_latitude, start_longitude, end_latitude, end_longitude, member_casual INTO NAME column_name VALUE null_rows),
ru AS (UNPIVOT r ON ride_id, rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id, start_latitude, start_longitude, end_latitude, end_longitude, member_casual INTO NAME column_name VALUE raw_null_rows)
SELECT su.source_month, su.column_name, su.total_rows, su.null_rows, ru.raw_null_rows
FROM su JOIN ru USING (source_month, column_name)
