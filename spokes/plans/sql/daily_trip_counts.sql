-- needs: fct_trips, dim_date
SELECT d.date_key, d.date_day, d.day_name, s.member_casual,
       CAST(count(f.ride_id) AS BIGINT) AS trip_count,
       CAST(count(*) FILTER (WHERE f.duration_is_valid) AS BIGINT) AS valid_duration_trip_count
FROM dim_date d
CROSS JOIN (VALUES ('member'), ('casual')) s(member_casual)
LEFT JOIN fct_trips f ON f.start_date_key = d.date_key AND f.member_casual = s.member_casual
GROUP BY ALL
