-- Final delays of runs with and without a report.
WITH runs AS (
    SELECT trip_id, service_date,
           first(route_id ORDER BY stop_sequence) AS route_id,
           last(delay_minutes ORDER BY stop_sequence) FILTER (delay_minutes IS NOT NULL) AS delay
    FROM stop_times GROUP BY trip_id, service_date
)
SELECT route_id,
       EXISTS (FROM {current_reports} r
               WHERE r.trip_id = runs.trip_id AND r.service_date = runs.service_date)
           AS has_malfunction,
       count(*) AS runs,
       sum(delay)::DOUBLE / count(*) AS mean_final_delay,
       max(delay)::DOUBLE AS max_final_delay
FROM runs
WHERE delay IS NOT NULL
GROUP BY 1, 2
