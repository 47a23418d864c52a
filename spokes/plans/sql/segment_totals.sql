-- needs: mart_station_demand
SELECT member_casual, CAST(sum(trip_count) AS BIGINT) AS segment_trip_count
FROM mart_station_demand GROUP BY member_casual
