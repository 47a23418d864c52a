-- needs: station_observations
SELECT historical_station_id, observed_station_name, min(observed_at) AS first_observed_at, max(observed_at) AS last_observed_at,
       count(*) AS observations,
       CAST(count(*) OVER (PARTITION BY historical_station_id) AS BIGINT) AS name_count
FROM station_observations
WHERE observed_station_name IS NOT NULL
GROUP BY 1, 2
QUALIFY count(*) OVER (PARTITION BY historical_station_id) >= 2
