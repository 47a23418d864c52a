-- needs: fct_trips
WITH cells AS (
    SELECT ride_id, unnest([
        {'c': 'rideable_type', 'v': CAST(rideable_type AS VARCHAR)},
        {'c': 'member_casual', 'v': member_casual},
        {'c': 'started_at', 'v': CAST(started_at AS VARCHAR)},
        {'c': 'ended_at', 'v': CAST(ended_at AS VARCHAR)},
        {'c': 'start_date_key', 'v': CAST(start_date_key AS VARCHAR)},
        {'c': 'start_station_key', 'v': start_station_key},
        {'c': 'end_station_key', 'v': end_station_key},
        {'c': 'start_station_name', 'v': start_station_name},
        {'c': 'end_station_name', 'v': end_station_name},
        {'c': 'start_latitude', 'v': CAST(start_latitude AS VARCHAR)},
        {'c': 'start_longitude', 'v': CAST(start_longitude AS VARCHAR)},
        {'c': 'end_latitude', 'v': CAST(end_latitude AS VARCHAR)},
        {'c': 'end_longitude', 'v': CAST(end_longitude AS VARCHAR)},
        {'c': 'duration_seconds', 'v': CAST(duration_seconds AS VARCHAR)},
        {'c': 'duration_is_valid', 'v': CAST(duration_is_valid AS VARCHAR)},
        {'c': 'valid_duration_seconds', 'v': CAST(valid_duration_seconds AS VARCHAR)},
        {'c': 'source_month', 'v': source_month},
        {'c': 'source_file', 'v': source_file}
    ]) AS cell
    FROM fct_trips
    WHERE ride_id IN (SELECT ride_id FROM fct_trips GROUP BY 1 HAVING count(*) > 1)
),
diff AS (
    SELECT ride_id, cell.c AS c
    FROM cells GROUP BY ride_id, cell.c
    HAVING count(DISTINCT coalesce(cell.v, '<null>')) > 1
)
SELECT f.ride_id, count(*) AS copies, count(DISTINCT source_month) AS source_months,
       coalesce((SELECT list_sort(list(c)) FROM diff WHERE diff.ride_id = f.ride_id), []) AS differing_columns
FROM fct_trips f
GROUP BY f.ride_id
HAVING count(*) > 1
