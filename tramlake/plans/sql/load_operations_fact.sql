-- One row per fact, without the generated trip_operations_id.
WITH calls AS (
    SELECT *, arrival - lag(departure) OVER run AS travel_seconds
    FROM {resolved_calls}
    WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence)
), first_reports AS (
    SELECT * FROM {current_reports}
    QUALIFY report_id = min(report_id) OVER (PARTITION BY trip_id, service_date, stop_sequence)
)
SELECT trip_id AS id_trip, service_date AS full_date, stop_sequence,
       route_id AS id_route, stop_id AS id_stop, id_tram,
       coalesce(m.id_malfunction, -1) AS id_malfunction,
       strftime(planned_at, '%H:%M') AS full_time,
       driver_pesel, row_effective_date, delay_minutes,
       round(travel_seconds / 60, 2)::DECIMAL(9, 2) AS planned_travel_time_minutes,
       delay_caused_minutes, repair_duration_minutes, is_on_site_repair, pickup_type, drop_off_type
FROM calls
LEFT JOIN first_reports r USING (trip_id, service_date, stop_sequence)
LEFT JOIN {load_malfunction_dim} m ON m.id_malfunction::TEXT = r.malfunction_id
WHERE NOT (no_trip OR no_route OR no_stop OR no_tram OR no_driver OR no_date OR no_time)
