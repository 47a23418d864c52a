-- needs: fct_trips
WITH placed AS (
    SELECT member_casual, start_station_key,
           start_latitude IS NOT NULL AND start_longitude IS NOT NULL AS known,
           CAST(round(CAST(CAST(start_latitude AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS latitude,
           CAST(round(CAST(CAST(start_longitude AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS longitude
    FROM fct_trips
)
SELECT CASE WHEN known THEN latitude END AS area_latitude, CASE WHEN known THEN longitude END AS area_longitude, member_casual,
       count(*) AS trip_count, count(*) FILTER (start_station_key = 'unknown') AS unknown_station_trips,
       count(DISTINCT start_station_key) FILTER (start_station_key <> 'unknown') AS station_count,
       count(*) / sum(count(*)) OVER (PARTITION BY member_casual) AS share_of_segment
FROM placed GROUP BY 1, 2, 3
