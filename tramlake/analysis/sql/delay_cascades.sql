-- The closure of all links between late runs.
WITH RECURSIVE late AS MATERIALIZED (
    FROM {timed_calls} WHERE delay_minutes > 5 AND arrival IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT service_date, a.trip_id AS reached, b.trip_id AS neighbour
    FROM late a JOIN late b USING (service_date)
    WHERE (a.stop_id = b.stop_id AND abs(a.actual - b.actual) <= 600) OR a.tram_id = b.tram_id
), closure(service_date, trip_id, reached) AS (
    SELECT DISTINCT service_date, trip_id, trip_id FROM late
    UNION
    SELECT service_date, trip_id, neighbour FROM closure JOIN links USING (service_date, reached)
)
SELECT service_date, trip_id, min(reached) AS cascade_id, count(*) AS cascade_runs
FROM closure
GROUP BY ALL
