-- needs: mart_bike_mix, mart_station_demand, mart_usage_patterns
SELECT 'mart_bike_mix' AS table_name, coalesce(rideable_type, '') || '|' || coalesce(member_casual, '') AS key_text, count(*) AS occurrences
FROM mart_bike_mix GROUP BY rideable_type, member_casual HAVING count(*) > 1
UNION ALL SELECT 'mart_station_demand', coalesce(station_key, '') || '|' || coalesce(member_casual, ''), count(*)
FROM mart_station_demand GROUP BY station_key, member_casual HAVING count(*) > 1
UNION ALL SELECT 'mart_usage_patterns', coalesce(CAST(day_of_week AS VARCHAR), '') || '|' || coalesce(CAST(start_hour AS VARCHAR), '') || '|' || coalesce(member_casual, ''), count(*)
FROM mart_usage_patterns GROUP BY day_of_week, start_hour, member_casual HAVING count(*) > 1
