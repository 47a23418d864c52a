-- needs: mart_station_demand, dim_station
WITH names AS (SELECT station_key, min(historical_station_name) AS station_name FROM dim_station GROUP BY 1),
named AS (
    SELECT m.*, n.station_name FROM mart_station_demand m LEFT JOIN names n USING (station_key)
    WHERE m.station_key <> 'unknown' AND m.member_casual IS NOT NULL
)
SELECT member_casual, station_key, station_name, trip_count, valid_duration_trip_count, avg_valid_duration_seconds,
       CAST(row_number() OVER (PARTITION BY member_casual ORDER BY trip_count DESC, station_key COLLATE "C") AS BIGINT) AS demand_rank,
       trip_count / sum(trip_count) OVER (PARTITION BY member_casual) AS share_of_named
FROM named
