-- Every scheduled run, and whether it has a call, per line and month.
SELECT route_id, year(service_date)::INT AS year, month(service_date)::INT AS month, agency_name,
       count(*) AS scheduled_runs,
       count(operated) AS operated_runs,
       (count(*) - count(operated)) / count(*) AS missing_share
FROM {newest_trips}
JOIN calendar_dates USING (service_id)
LEFT JOIN (SELECT DISTINCT trip_id, service_date, true AS operated FROM stop_times)
     USING (trip_id, service_date)
LEFT JOIN {newest_routes} USING (route_id)
LEFT JOIN agency USING (agency_id)
WHERE exception_type = 1
GROUP BY ALL
