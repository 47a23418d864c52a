-- needs: fct_trips, dim_station, stg_stations
WITH pos AS (
    SELECT start_station_key AS station_key, avg(start_latitude) AS lat, avg(start_longitude) AS lon
    FROM fct_trips WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL GROUP BY 1
),
review AS (
    SELECT d.historical_station_id, d.matching_status, p.lat, p.lon
    FROM (SELECT DISTINCT station_key, historical_station_id, matching_status FROM dim_station
          WHERE matching_status IN ('unmatched', 'ambiguous')) d
    JOIN pos p USING (station_key)
),
dist AS (
    SELECT r.historical_station_id, r.matching_status, s.station_id AS gbfs_station_id, s.station_name AS gbfs_station_name,
           2 * 6371008.8 * asin(least(1, sqrt(sin(radians(s.latitude - r.lat) / 2) ^ 2
               + cos(radians(r.lat)) * cos(radians(s.latitude)) * sin(radians(s.longitude - r.lon) / 2) ^ 2))) AS distance_m
    FROM review r, stg_stations s
    WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL
)
SELECT d.historical_station_id, d.matching_status, d.gbfs_station_id,
       d.gbfs_station_name,
       d.distance_m, d.distance_m <= 100 AS within_100m
FROM dist d
QUALIFY row_number() OVER (PARTITION BY historical_station_id ORDER BY distance_m, gbfs_station_id COLLATE "C", gbfs_station_name NULLS FIRST) = 1
