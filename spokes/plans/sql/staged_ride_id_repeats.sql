-- needs: stg_trips, distinct_staged_trips
SELECT o.ride_id, o.occurrences, d.distinct_rows, o.source_months
FROM (SELECT ride_id, count(*) AS occurrences, count(DISTINCT source_month) AS source_months
      FROM stg_trips WHERE ride_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) o
JOIN (SELECT ride_id, count(*) AS distinct_rows FROM distinct_staged_trips GROUP BY 1) d USING (ride_id)
