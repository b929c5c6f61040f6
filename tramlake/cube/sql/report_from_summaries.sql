-- All calls by year, by line, by stop and by tram.
SELECT request, member,
       count(*) AS operations,
       sum(delay)::DOUBLE AS delay_minutes,
       sum(delay)::DOUBLE / count(*) AS average_delay,
       CASE request WHEN 'tram_id' THEN 'detail' ELSE 'summary' END AS answered_from
FROM (
    SELECT unnest(['year', 'route_id', 'stop_id', 'tram_id']) AS request,
           unnest([year(service_date)::TEXT, route_id::TEXT, stop_id::TEXT, tram_id]) AS member,
           coalesce(delay_minutes, 0) AS delay
    FROM stop_times
)
GROUP BY request, member
