-- needs: dim_station, fct_trips
SELECT 'dim_station' AS table_name, 'matching_status' AS column_name, matching_status AS value, count(*) AS occurrences
FROM dim_station WHERE matching_status NOT IN ('matched', 'unmatched', 'ambiguous', 'unknown') GROUP BY 3
UNION ALL SELECT 'fct_trips', 'rideable_type', rideable_type, count(*) FROM fct_trips
WHERE rideable_type NOT IN ('classic_bike', 'electric_bike') GROUP BY 3
UNION ALL SELECT 'fct_trips', 'member_casual', member_casual, count(*) FROM fct_trips
WHERE member_casual NOT IN ('member', 'casual') GROUP BY 3
UNION ALL SELECT 'fct_trips', 'duration_is_valid', CAST(duration_is_valid AS VARCHAR), count(*) FROM fct_trips
WHERE duration_is_valid NOT IN (true, false) GROUP BY 3
