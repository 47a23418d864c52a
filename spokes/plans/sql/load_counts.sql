-- needs: feed_explode
SELECT table_name, source_month, row_count FROM (
    SELECT 'trips' AS table_name, source_month, count(*) AS row_count, 0 AS o FROM raw_trips GROUP BY source_month
    UNION ALL
    SELECT 'stations', NULL, count(*), 1 FROM feed_explode WHERE source_snapshot = 'station_information.json'
)
ORDER BY o, source_month
