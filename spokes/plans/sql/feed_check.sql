-- Feed document validation with the first failing reason.
SELECT snapshot_file, reason IS NULL AS valid, reason,
       CASE WHEN ok_json AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.stations') = 'ARRAY'
            THEN CAST(json_array_length(body, '$.data.stations') AS BIGINT) END AS station_count
FROM (
    SELECT snapshot_file, body, ok_json,
        CASE
            WHEN NOT ok_json THEN 'invalid_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'root_not_object'
            WHEN coalesce(json_type(body, '$.data'), '') <> 'OBJECT'
              OR coalesce(json_type(body, '$.data.stations'), '') <> 'ARRAY' THEN 'missing_stations'
            WHEN len(list_filter(json_type(body, '$.data.stations[*]'), lambda t: t <> 'OBJECT')) > 0 THEN 'station_not_object'
            WHEN json_type(body, '$.last_updated') IS NOT NULL
             AND json_type(body, '$.last_updated') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN 'bad_last_updated'
        END AS reason
    FROM (SELECT *, coalesce(trim(body) <> '' AND json_valid(body), false) AS ok_json FROM feed_snapshots)
)
