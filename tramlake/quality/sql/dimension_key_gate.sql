-- Null and repeated keys per source and delivery.
WITH delivered(source, delivery, id) AS (
    SELECT 'routes', snapshot_no::TEXT, route_id::TEXT FROM routes
    UNION ALL SELECT 'stops', snapshot_no::TEXT, stop_id::TEXT FROM stops
    UNION ALL SELECT 'trips', snapshot_no::TEXT, trip_id::TEXT FROM trips
    UNION ALL SELECT 'trams_csv', snapshot_no::TEXT, id::TEXT FROM {judged_tram_lines}
    UNION ALL SELECT 'malfunctions_csv', snapshot_no::TEXT, id::TEXT FROM {judged_malfunction_lines}
    UNION ALL SELECT 'driver_exports', export_date::TEXT, driver_pesel FROM driver_exports
)
SELECT source, delivery,
       count(*) AS row_count,
       count(*) - count(id) AS null_keys,
       count(DISTINCT id) FILTER (copies > 1) AS duplicate_keys,
       null_keys = 0 AND duplicate_keys = 0 AS passed
FROM (SELECT *, count(*) OVER (PARTITION BY source, delivery, id) AS copies FROM delivered)
GROUP BY source, delivery
