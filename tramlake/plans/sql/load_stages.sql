-- The nine tables and the stage in which each is loaded.
SELECT * FROM (
    VALUES ('date_dim', 1), ('time_dim', 1),
           ('route_dim', 2), ('stop_dim', 2), ('trip_dim', 2),
           ('tram_dim', 2), ('malfunction_dim', 2), ('driver_dim', 2),
           ('operations_fact', 3)
) AS stages(table_name, load_stage)
