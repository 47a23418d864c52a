-- needs: fct_trips
SELECT member_casual, rideable_type, b AS bin_start_seconds,
       CASE WHEN b < 7200 THEN b + 300 END AS bin_end_seconds,
       count(*) AS trip_count
FROM (SELECT *, CAST(least(floor(valid_duration_seconds / 300) * 300, 7200) AS BIGINT) AS b
      FROM fct_trips WHERE valid_duration_seconds IS NOT NULL)
GROUP BY 1, 2, 3
