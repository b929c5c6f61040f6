-- On-time calls per line and year.
SELECT route_id, year, route_short_name,
       count(*) AS operations,
       count(delay_minutes) AS measured,
       count(*) FILTER (delay_minutes <= 0) AS on_time,
       on_time / operations AS punctuality
FROM {timed_calls} LEFT JOIN {newest_routes} USING (route_id)
GROUP BY route_id, year, route_short_name
