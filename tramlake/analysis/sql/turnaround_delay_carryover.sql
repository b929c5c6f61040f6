-- Neighbouring runs of a tram, by the minutes between them.
WITH runs AS (
    SELECT trip_id, service_date,
           first(tram_id ORDER BY stop_sequence) AS tram_id,
           first(arrival ORDER BY stop_sequence) AS begins,
           last(arrival ORDER BY stop_sequence) AS ends,
           first(delay_minutes ORDER BY stop_sequence) AS start_delay,
           last(delay_minutes ORDER BY stop_sequence) AS last_delay
    FROM {timed_calls} WHERE actual IS NOT NULL
    GROUP BY trip_id, service_date
), neighbours AS (
    SELECT begins - lag(ends) OVER w AS layover, lag(last_delay) OVER w AS end_delay, start_delay
    FROM runs WHERE tram_id IS NOT NULL
    WINDOW w AS (PARTITION BY tram_id, service_date ORDER BY begins, trip_id)
)
SELECT (layover // 60)::INT AS layover_minutes,
       count(*) AS turnarounds,
       sum(end_delay)::DOUBLE / count(*) AS mean_end_delay,
       sum(start_delay)::DOUBLE / count(*) AS mean_start_delay,
       count(*) FILTER (end_delay * 60 > layover) AS overruns
FROM neighbours
WHERE layover BETWEEN 0 AND 1800
GROUP BY 1
