-- needs: station_aliases, stg_stations, match_candidates
SELECT DISTINCT a.historical_station_id, s.station_id AS gbfs_station_id, a.normalized_name, m.gbfs_candidate_count AS candidate_count
FROM station_aliases a
JOIN stg_stations s ON s.station_name IS NOT NULL AND s.station_id IS NOT NULL
 AND lower(regexp_replace(rtrim(s.station_name, '*'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) = a.normalized_name
JOIN match_candidates m ON m.historical_station_id = a.historical_station_id AND m.matching_status = 'ambiguous'
