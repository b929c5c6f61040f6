-- Reports per line and malfunction type.
SELECT route_id, malfunction_type,
       count(*) AS reports,
       sum(coalesce(delay_caused_minutes, 0))::DOUBLE AS delay_caused_minutes,
       sum(coalesce(repair_duration_minutes, 0))::BIGINT AS repair_duration_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY route_id) AS share_of_route,
       count(*) / sum(count(*)) OVER () AS share_of_all
FROM {current_reports}
LEFT JOIN stop_times USING (trip_id, service_date, stop_sequence)
LEFT JOIN {load_malfunction_dim} ON id_malfunction::TEXT = malfunction_id
GROUP BY route_id, malfunction_type
