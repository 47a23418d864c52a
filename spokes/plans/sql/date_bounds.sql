-- needs: stg_trips
SELECT first_date, last_date, CAST(last_date - first_date + 1 AS BIGINT) AS day_count
FROM (
    SELECT min(d) AS first_date, max(d) AS last_date
    FROM (
        SELECT CAST(started_at AS DATE) AS d FROM stg_trips
        UNION ALL
        SELECT CAST(ended_at AS DATE) FROM stg_trips
    )
)
