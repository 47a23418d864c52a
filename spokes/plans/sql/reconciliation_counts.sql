-- needs: stg_trips, distinct_staged_trips, fct_trips
SELECT raw_rows, staged_rows, raw_rows - dedup_rows AS duplicate_rows_removed, dedup_rows - kept AS excluded_rows, fact_rows,
       raw_rows = staged_rows AND raw_rows = (raw_rows - dedup_rows) + (dedup_rows - kept) + fact_rows AS balanced
FROM (SELECT
    (SELECT count(*) FROM raw_trips) AS raw_rows,
    (SELECT count(*) FROM stg_trips) AS staged_rows,
    (SELECT count(*) FROM distinct_staged_trips) AS dedup_rows,
    (SELECT count(*) FROM distinct_staged_trips WHERE ride_id IS NOT NULL AND started_at IS NOT NULL) AS kept,
    (SELECT count(*) FROM fct_trips) AS fact_rows)
