-- needs: fct_trips, dim_date
SELECT
    CAST(dd.day_of_week AS VARCHAR) || '|' || CAST(hour(f.started_at) AS VARCHAR) || '|' || f.member_casual AS mart_key,
    dd.day_of_week,
    dd.day_name,
    CAST(hour(f.started_at) AS BIGINT) AS start_hour,
    f.member_casual,
    count(*) AS trip_count,
    count(f.valid_duration_seconds) AS valid_duration_trip_count,
    avg(f.valid_duration_seconds) AS avg_valid_duration_seconds
FROM fct_trips f
JOIN dim_date dd ON dd.date_key = f.start_date_key
GROUP BY ALL
