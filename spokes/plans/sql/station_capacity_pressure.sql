-- needs: station_net_flow, dim_station
WITH matched AS (
    SELECT station_key, min(gbfs_station_id) AS gbfs_station_id, max(capacity) AS capacity
    FROM dim_station WHERE matching_status = 'matched' GROUP BY 1
)
SELECT m.gbfs_station_id, n.activity_date, count(*) AS trip_station_codes, max(m.capacity) AS capacity,
       CAST(sum(n.departures) AS BIGINT) AS departures, CAST(sum(n.arrivals) AS BIGINT) AS arrivals,
       CAST(sum(n.arrivals) - sum(n.departures) AS BIGINT) AS net_flow,
       CASE WHEN max(m.capacity) > 0 THEN (sum(n.arrivals) - sum(n.departures)) / max(m.capacity) END AS net_flow_per_dock
FROM station_net_flow n JOIN matched m USING (station_key)
GROUP BY 1, 2
