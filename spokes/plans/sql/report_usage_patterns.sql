-- needs: mart_usage_patterns
SELECT day_of_week, day_name, start_hour, member_casual, trip_count,
       valid_duration_trip_count, avg_valid_duration_seconds
FROM mart_usage_patterns
ORDER BY day_of_week, start_hour, member_casual NULLS LAST
