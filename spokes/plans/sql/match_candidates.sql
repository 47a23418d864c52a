-- needs: station_aliases, stg_stations, station_observations
WITH feed AS (
    SELECT station_id,
           lower(regexp_replace(rtrim(station_name, '*'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS normalized_name
    FROM stg_stations WHERE station_name IS NOT NULL
),
pairs AS (
    SELECT DISTINCT a.historical_station_id, f.station_id
    FROM station_aliases a JOIN feed f USING (normalized_name)
),
agg AS (
    SELECT historical_station_id, count(DISTINCT station_id) AS n, min(station_id COLLATE "C") AS first_id
    FROM pairs GROUP BY 1
)
SELECT ids.historical_station_id,
       CAST(coalesce(n, 0) AS BIGINT) AS gbfs_candidate_count,
       first_id AS matched_gbfs_station_id,
       CASE WHEN coalesce(n, 0) = 0 THEN 'unmatched' WHEN n = 1 THEN 'matched' ELSE 'ambiguous' END AS matching_status
FROM (SELECT DISTINCT historical_station_id FROM station_observations) ids
LEFT JOIN agg USING (historical_station_id)
