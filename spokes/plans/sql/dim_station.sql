-- needs: match_candidates, latest_station_names, stg_stations
SELECT
    'historical:' || m.historical_station_id AS station_key,
    m.historical_station_id,
    l.historical_station_name,
    m.matching_status,
    s.station_id AS gbfs_station_id,
    s.station_name AS gbfs_station_name,
    s.latitude, s.longitude, s.capacity, s.has_kiosk, s.station_type,
    s.snapshot_updated_at AS gbfs_snapshot_updated_at
FROM match_candidates m
LEFT JOIN latest_station_names l USING (historical_station_id)
LEFT JOIN (SELECT * FROM stg_stations WHERE station_name IS NOT NULL) s
    ON m.matching_status = 'matched' AND s.station_id = m.matched_gbfs_station_id
UNION ALL
SELECT 'unknown', NULL, 'Unknown station', 'unknown', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
