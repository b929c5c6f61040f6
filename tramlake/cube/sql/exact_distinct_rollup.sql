-- The true numbers that the sketches estimate.
SELECT route_id,
       CASE grouping(year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'all' END AS level,
       year, month,
       count(*) AS operations,
       count(DISTINCT trip_id) AS trips,
       count(DISTINCT tram_id) AS trams,
       count(DISTINCT driver_pesel) AS drivers
FROM {timed_calls}
GROUP BY route_id, ROLLUP (year, month)
