-- needs: mart_bike_mix
SELECT rideable_type, member_casual, trip_count, trip_share_within_segment,
       valid_duration_trip_count, avg_valid_duration_seconds
FROM mart_bike_mix
ORDER BY member_casual NULLS LAST, rideable_type NULLS LAST
