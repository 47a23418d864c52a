-- needs: feed_check
SELECT CAST(s AS VARCHAR) AS station_json, f.snapshot_file AS source_snapshot,
       CAST(json_extract(f.body, '$.last_updated') AS BIGINT) AS snapshot_last_updated
FROM feed_snapshots f
JOIN feed_check c ON c.snapshot_file = f.snapshot_file AND c.valid,
     unnest(json_extract(f.body, '$.data.stations[*]')) AS t(s)
