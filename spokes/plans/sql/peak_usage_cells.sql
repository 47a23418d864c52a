-- needs: mart_usage_patterns
SELECT member_casual, day_of_week, day_name, start_hour, trip_count, valid_duration_trip_count, avg_valid_duration_seconds
FROM mart_usage_patterns m
WHERE member_casual IS NOT NULL
  AND trip_count = (SELECT max(trip_count) FROM mart_usage_patterns x WHERE x.member_casual = m.member_casual)
