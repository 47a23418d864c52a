-- Staged trip rows: trimmed text, lenient wall-clock times and coordinates.
SELECT
    nullif(regexp_replace(ride_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS ride_id,
    nullif(regexp_replace(rideable_type, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS rideable_type,
    CASE WHEN regexp_full_match(trim(started_at), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN try_cast(trim(started_at) AS TIMESTAMP) END AS started_at,
    CASE WHEN regexp_full_match(trim(ended_at), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
         THEN try_cast(trim(ended_at) AS TIMESTAMP) END AS ended_at,
    nullif(regexp_replace(start_station_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS start_station_name,
    nullif(regexp_replace(start_station_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS start_station_id,
    nullif(regexp_replace(end_station_name, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS end_station_name,
    nullif(regexp_replace(end_station_id, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS end_station_id,
    try_cast(start_lat AS DOUBLE) AS start_latitude,
    try_cast(start_lng AS DOUBLE) AS start_longitude,
    try_cast(end_lat AS DOUBLE) AS end_latitude,
    try_cast(end_lng AS DOUBLE) AS end_longitude,
    nullif(regexp_replace(member_casual, '^\p{Zs}+|\p{Zs}+$', '', 'g'), '') AS member_casual,
    source_month,
    source_file
FROM raw_trips
