-- The calls that fail to find at least one key.
SELECT trip_id, service_date, stop_sequence,
       no_trip, no_route, no_stop, no_tram, no_driver, no_date, no_time
FROM {resolved_calls}
WHERE no_trip OR no_route OR no_stop OR no_tram OR no_driver OR no_date OR no_time
