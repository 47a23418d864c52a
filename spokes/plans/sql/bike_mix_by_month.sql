-- needs: fct_trips
SELECT source_month, member_casual, rideable_type, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY source_month, member_casual) AS share_within_month_segment,
       avg(valid_duration_seconds) AS avg_valid_duration_seconds
FROM fct_trips GROUP BY 1, 2, 3
