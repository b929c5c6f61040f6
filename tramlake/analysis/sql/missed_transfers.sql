-- Each call's connection to each other line, and whether it was missed.
WITH calls AS (
    FROM {timed_calls} WHERE actual IS NOT NULL AND departure IS NOT NULL
), planned AS (
    SELECT a.route_id AS from_route_id, d.route_id AS to_route_id,
           d.departure + d.delay_minutes * 60 < a.actual AS was_missed
    FROM calls a JOIN calls d USING (stop_id, service_date)
    WHERE a.route_id <> d.route_id AND d.departure - a.arrival BETWEEN 120 AND 600
    QUALIFY row_number() OVER (PARTITION BY a.trip_id, service_date, a.stop_sequence, d.route_id
                               ORDER BY d.departure, d.trip_id, d.stop_sequence) = 1
)
SELECT from_route_id, to_route_id,
       count(*) AS connections,
       count(*) FILTER (was_missed) AS missed,
       missed / connections AS missed_share
FROM planned
GROUP BY from_route_id, to_route_id
