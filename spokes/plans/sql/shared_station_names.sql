-- needs: station_aliases, stg_stations
SELECT a.normalized_name, list_sort(list(DISTINCT a.historical_station_id)) AS station_ids,
       count(DISTINCT a.historical_station_id) AS id_count,
       coalesce(any_value(f.n), 0) AS feed_station_count
FROM station_aliases a
LEFT JOIN (SELECT lower(regexp_replace(rtrim(station_name, '*'), '^\p{Zs}+|\p{Zs}+$', '', 'g')) AS normalized_name,
                  count(DISTINCT station_id) AS n
           FROM stg_stations WHERE station_name IS NOT NULL GROUP BY 1) f USING (normalized_name)
GROUP BY a.normalized_name
HAVING count(DISTINCT a.historical_station_id) >= 2
