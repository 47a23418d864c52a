-- needs: fct_trips
SELECT ride_id, started_at, source_month, strftime(started_at, '%Y%m') AS start_month,
       CAST(CAST(left(source_month, 4) AS BIGINT) * 12 + CAST(right(source_month, 2) AS BIGINT)
            - (year(started_at) * 12 + month(started_at)) AS BIGINT) AS months_late
FROM fct_trips
WHERE strftime(started_at, '%Y%m') <> source_month
