-- needs: mart_station_demand, dim_station
WITH totals AS (
    SELECT member_casual, sum(trip_count) AS segment_trip_count
    FROM mart_station_demand WHERE member_casual IS NOT NULL GROUP BY 1
),
base AS (
    SELECT m.member_casual, m.station_key, d.historical_station_name AS station_name, m.trip_count,
           CAST(t.segment_trip_count AS BIGINT) AS segment_trip_count,
           m.valid_duration_trip_count, m.avg_valid_duration_seconds
    FROM mart_station_demand m
    JOIN dim_station d ON d.station_key = m.station_key
    JOIN totals t ON t.member_casual = m.member_casual
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY member_casual ORDER BY trip_count DESC, station_key COLLATE "C") AS r
    FROM base WHERE station_key <> 'unknown'
)
SELECT 'named_station' AS station_group, member_casual, station_key, station_name, trip_count, segment_trip_count,
       valid_duration_trip_count, avg_valid_duration_seconds, CAST(NULL AS DOUBLE) AS unknown_trip_share,
       CAST(r AS BIGINT) AS demand_rank
FROM ranked WHERE r <= 10
UNION ALL
SELECT 'unknown_station', member_casual, station_key, station_name, trip_count, segment_trip_count,
       valid_duration_trip_count, avg_valid_duration_seconds, trip_count / segment_trip_count, CAST(NULL AS BIGINT)
FROM base WHERE station_key = 'unknown'
ORDER BY member_casual, station_group, demand_rank NULLS LAST
