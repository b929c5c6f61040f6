-- The calls with a known line, stop and trip and a date in the calendar.
SELECT trip_id, service_date, stop_sequence,
       route_short_name, district, trip_headsign, delay_minutes
FROM stop_times
JOIN {newest_routes} USING (route_id)
JOIN {newest_stops} USING (stop_id)
JOIN {newest_trips} USING (trip_id)
WHERE year(service_date) BETWEEN 2023 AND 2026
