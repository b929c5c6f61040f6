-- Every call with its tram, its driver version, and a flag for each key that it fails to find.
SELECT c.*, id_tram, row_effective_date,
       trip_id NOT IN (SELECT id_trip FROM {load_trip_dim}) AS no_trip,
       route_id NOT IN (SELECT id_route FROM {load_route_dim}) AS no_route,
       stop_id NOT IN (SELECT id_stop FROM {load_stop_dim}) AS no_stop,
       id_tram IS NULL AS no_tram,
       row_effective_date IS NULL AS no_driver,
       c.year NOT BETWEEN 2023 AND 2026 AS no_date,
       arrival IS NULL AS no_time
FROM {timed_calls} c
LEFT JOIN {load_tram_dim} t ON t.id_tram::TEXT = c.tram_id
LEFT JOIN {load_driver_dim} d
       ON d.driver_pesel = c.driver_pesel
      AND service_date >= row_effective_date
      AND service_date < coalesce(row_expiration_date, DATE 'infinity')
