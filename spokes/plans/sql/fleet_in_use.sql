-- needs: fct_trips
WITH days AS (
    SELECT ride_id, rideable_type, started_at, ended_at,
           unnest(generate_series(date_trunc('day', started_at), date_trunc('day', ended_at - INTERVAL 1 MICROSECOND), INTERVAL 1 DAY)) AS midnight
    FROM fct_trips WHERE duration_is_valid
), instants AS (
    SELECT DISTINCT rideable_type, midnight, greatest(started_at, midnight) AS instant FROM days
), counts AS (
    SELECT i.rideable_type, i.midnight, i.instant, count(DISTINCT d.ride_id) AS trips
    FROM instants i JOIN days d
      ON d.midnight = i.midnight AND d.rideable_type IS NOT DISTINCT FROM i.rideable_type AND d.started_at <= i.instant AND i.instant < d.ended_at
    GROUP BY ALL
)
SELECT CAST(midnight AS DATE) AS activity_date, rideable_type, max(trips) AS peak_trips,
       CAST(arg_min(instant, row(-trips, instant)) AS TIMESTAMP) AS peak_at, CAST(coalesce(max(trips) FILTER (instant = midnight), 0) AS BIGINT) AS trips_at_midnight
FROM counts GROUP BY midnight, rideable_type
