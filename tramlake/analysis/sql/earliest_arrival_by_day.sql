-- Every time at which a passenger can be at a stop, and the earliest of them.
WITH RECURSIVE calls AS MATERIALIZED (
    SELECT service_date, trip_id, stop_sequence, stop_id, actual::DECIMAL(18, 2) AS actual
    FROM {timed_calls}
), visits(service_date, stop_id, reached) AS (
    SELECT DISTINCT service_date, stop_id, 25200::DECIMAL(18, 2)
    FROM calls WHERE stop_id = {busiest_stop}
    UNION
    SELECT service_date, leaving.stop_id, min(leaving.actual)
    FROM visits
    JOIN calls boarding USING (service_date, stop_id)
    JOIN calls leaving USING (service_date, trip_id)
    WHERE boarding.actual >= reached
      AND leaving.stop_sequence > boarding.stop_sequence
      AND leaving.actual >= boarding.actual
    GROUP BY ALL
)
SELECT service_date, stop_id, min(reached)::DOUBLE AS arrival_seconds
FROM visits
WHERE stop_id <> {busiest_stop}
GROUP BY ALL
