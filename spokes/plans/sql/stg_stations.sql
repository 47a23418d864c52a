-- needs: feed_explode
SELECT
    station_json,
    nullif(regexp_replace(json_extract_string(station_json, '$.station_id'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS station_id,
    nullif(regexp_replace(json_extract_string(station_json, '$.name'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS station_name,
    nullif(regexp_replace(json_extract_string(station_json, '$.short_name'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS short_name,
    nullif(regexp_replace(json_extract_string(station_json, '$.external_id'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS external_id,
    try_cast(json_extract_string(station_json, '$.lat') AS DOUBLE) AS latitude,
    try_cast(json_extract_string(station_json, '$.lon') AS DOUBLE) AS longitude,
    CASE WHEN cap = floor(cap) THEN CAST(cap AS INTEGER) END AS capacity,
    CASE lower(trim(json_extract_string(station_json, '$.has_kiosk')))
        WHEN 'true' THEN true WHEN 'false' THEN false END AS has_kiosk,
    nullif(regexp_replace(json_extract_string(station_json, '$.station_type'), '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS station_type,
    source_snapshot,
    snapshot_last_updated,
    to_timestamp(snapshot_last_updated) AT TIME ZONE 'UTC' AS snapshot_updated_at
FROM (
    SELECT *, try_cast(json_extract_string(station_json, '$.capacity') AS DECIMAL(38, 9)) AS cap
    FROM feed_explode
    WHERE source_snapshot = 'station_information.json'
)
