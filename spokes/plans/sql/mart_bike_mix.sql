-- needs: fct_trips
SELECT
    rideable_type || '|' || member_casual AS mart_key,
    rideable_type,
    member_casual,
    trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY member_casual) AS trip_share_within_segment,
    valid_duration_trip_count,
    avg_valid_duration_seconds
FROM (
    SELECT rideable_type, member_casual, count(*) AS trip_count,
           count(valid_duration_seconds) AS valid_duration_trip_count,
           avg(valid_duration_seconds) AS avg_valid_duration_seconds
    FROM fct_trips GROUP BY ALL
)
