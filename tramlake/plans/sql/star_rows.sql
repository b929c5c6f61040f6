-- Every row of the nine tables as text: what identifies it, and all its values.
SELECT 'date_dim' AS table_name, id_date::TEXT AS identity, to_json(t)::TEXT AS content
FROM {load_date_dim} t
UNION ALL SELECT 'time_dim', id_time::TEXT, full_time FROM {load_time_dim} t
UNION ALL SELECT 'route_dim', id_route::TEXT, to_json(t)::TEXT FROM {load_route_dim} t
UNION ALL SELECT 'stop_dim', id_stop::TEXT, to_json(t)::TEXT FROM {load_stop_dim} t
UNION ALL SELECT 'trip_dim', id_trip::TEXT, to_json(t)::TEXT FROM {load_trip_dim} t
UNION ALL SELECT 'tram_dim', id_tram::TEXT, to_json(t)::TEXT FROM {load_tram_dim} t
UNION ALL
SELECT 'malfunction_dim', id_malfunction::TEXT, to_json(t)::TEXT FROM {load_malfunction_dim} t
UNION ALL
SELECT 'driver_dim', concat_ws('/', driver_pesel, row_effective_date), to_json(t)::TEXT
FROM {load_driver_dim} t
UNION ALL
SELECT 'operations_fact', concat_ws('/', id_trip, full_date, stop_sequence), to_json(t)::TEXT
FROM {load_operations_fact} t
