-- needs: station_observations
SELECT historical_station_id, normalized_name,
       count(*) AS observations, count(DISTINCT observed_station_name) AS distinct_spellings
FROM (
    SELECT historical_station_id, observed_station_name,
           lower(regexp_replace(rtrim(observed_station_name, '*'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS normalized_name
    FROM station_observations
    WHERE observed_station_name IS NOT NULL
)
GROUP BY ALL
