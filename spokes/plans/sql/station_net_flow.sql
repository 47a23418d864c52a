-- needs: fct_trips
SELECT station_key, activity_date,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM (
    SELECT start_station_key AS station_key, CAST(started_at AS DATE) AS activity_date, 1 AS dep, 0 AS arr
    FROM fct_trips WHERE start_station_key <> 'unknown'
    UNION ALL
    SELECT end_station_key, CAST(ended_at AS DATE), 0, 1
    FROM fct_trips WHERE end_station_key <> 'unknown' AND ended_at IS NOT NULL
)
GROUP BY ALL
