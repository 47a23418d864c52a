-- needs: stg_trips
SELECT DISTINCT * FROM stg_trips
