-- The measures of all facts per line.
SELECT id_route,
       count(*) AS operations,
       count(*) FILTER (id_malfunction <> -1) AS malfunction_operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE AS delay_minutes,
       sum(coalesce(planned_travel_time_minutes, 0))::DOUBLE AS planned_travel_time_minutes,
       sum(coalesce(delay_caused_minutes, 0))::DOUBLE AS delay_caused_minutes,
       sum(coalesce(repair_duration_minutes, 0))::BIGINT AS repair_duration_minutes
FROM {load_operations_fact}
GROUP BY id_route
