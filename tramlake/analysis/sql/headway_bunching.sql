-- Planned and actual gaps between neighbouring calls of a line at a stop.
SELECT route_id, stop_id,
       count(*) AS pairs,
       count(*) FILTER (actual_gap * 2 < planned_gap) AS bunched_pairs,
       sum(planned_gap)::DOUBLE / count(*) / 60 AS mean_planned_gap,
       sum(abs(actual_gap - planned_gap))::DOUBLE / count(*) / 60 AS mean_gap_error
FROM (
    SELECT route_id, stop_id,
           arrival - lag(arrival) OVER w AS planned_gap,
           actual - lag(actual) OVER w AS actual_gap
    FROM {timed_calls} WHERE actual IS NOT NULL
    WINDOW w AS (PARTITION BY route_id, stop_id, service_date
                 ORDER BY arrival, trip_id, stop_sequence)
)
WHERE planned_gap BETWEEN 1 AND 1800
GROUP BY route_id, stop_id
