-- needs: date_bounds
SELECT
    CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
    CAST(d AS TIMESTAMP) AS date_day,
    CAST(year(d) AS BIGINT) AS calendar_year,
    CAST(month(d) AS BIGINT) AS calendar_month,
    CAST(day(d) AS BIGINT) AS day_of_month,
    CAST(dayofweek(d) AS BIGINT) AS day_of_week,
    dayname(d) AS day_name
FROM (
    SELECT CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP), CAST(last_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS d
    FROM date_bounds
    WHERE first_date IS NOT NULL
)
