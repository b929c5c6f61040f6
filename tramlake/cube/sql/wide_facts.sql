-- Every fact with the attributes of all eight dimensions.
SELECT *
FROM {load_operations_fact}
JOIN {load_date_dim} USING (full_date)
JOIN {load_time_dim} USING (full_time)
JOIN {load_route_dim} USING (id_route)
JOIN {load_stop_dim} USING (id_stop)
JOIN {load_trip_dim} USING (id_trip)
JOIN {load_tram_dim} USING (id_tram)
JOIN {load_malfunction_dim} USING (id_malfunction)
JOIN {load_driver_dim} USING (driver_pesel, row_effective_date)
