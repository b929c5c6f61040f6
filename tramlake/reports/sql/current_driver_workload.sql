-- Each driver's current version and all their calls.
SELECT driver_pesel, experience_category, row_effective_date,
       count(trip_id) AS operations,
       count(DISTINCT trip_id || '/' || service_date) AS runs,
       count(DISTINCT service_date) AS days_worked,
       count(*) FILTER (service_date >= row_effective_date) AS current_operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE / nullif(count(trip_id), 0) AS average_delay
FROM {load_driver_dim} LEFT JOIN stop_times USING (driver_pesel)
WHERE is_current
GROUP BY ALL
