-- Daily calls against daily delay per call.
SELECT route_id,
       count(*) AS days,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope
FROM (
    SELECT route_id, count(*) AS x,
           sum(coalesce(delay_minutes, 0) * 100)::DOUBLE / (count(*) * 100) AS y
    FROM stop_times GROUP BY route_id, service_date
)
GROUP BY route_id
