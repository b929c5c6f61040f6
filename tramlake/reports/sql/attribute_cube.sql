-- Totals by every subset of four attributes.
SELECT grouping(route_short_name, district, direction_id, day_of_week)::INT AS rolled_up,
       route_short_name, district, direction_id, day_of_week,
       count(*) AS operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE AS delay_minutes
FROM (
    SELECT route_short_name, district, direction_id::INT AS direction_id,
           isodow(service_date)::INT AS day_of_week, delay_minutes
    FROM stop_times
    LEFT JOIN {newest_routes} USING (route_id)
    LEFT JOIN {newest_stops} USING (stop_id)
    LEFT JOIN {newest_trips} USING (trip_id)
)
GROUP BY CUBE (route_short_name, district, direction_id, day_of_week)
HAVING count(*) > 0
