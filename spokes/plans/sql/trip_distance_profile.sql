-- needs: fct_trips
SELECT member_casual, rideable_type, count(*) AS trips_with_coordinates,
       avg(d) AS avg_distance_m, max(d) AS max_distance_m,
       count(*) FILTER (WHERE d = 0) AS same_point_trips,
       avg(d / valid_duration_seconds * 3.6) AS avg_speed_kmh
FROM (
    SELECT *, 2 * 6371008.8 * asin(sqrt(
        sin(radians(end_latitude - start_latitude) / 2) ^ 2
        + cos(radians(start_latitude)) * cos(radians(end_latitude)) * sin(radians(end_longitude - start_longitude) / 2) ^ 2)) AS d
    FROM fct_trips
    WHERE start_latitude IS NOT NULL AND start_longitude IS NOT NULL AND end_latitude IS NOT NULL AND end_longitude IS NOT NULL
)
GROUP BY ALL
