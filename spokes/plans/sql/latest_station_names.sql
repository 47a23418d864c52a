-- needs: station_observations
SELECT historical_station_id, observed_station_name AS historical_station_name, observed_at AS last_observed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY historical_station_id
        ORDER BY observed_at DESC NULLS LAST, observed_station_name COLLATE "C" ASC) AS rn
    FROM station_observations
    WHERE observed_station_name IS NOT NULL
)
WHERE rn = 1
