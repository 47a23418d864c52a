-- needs: station_aliases, stg_stations
SELECT station_id, station_name, capacity, latitude, longitude
FROM stg_stations
WHERE station_name IS NOT NULL
  AND lower(regexp_replace(rtrim(station_name, '*'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) NOT IN (SELECT normalized_name FROM station_aliases)
