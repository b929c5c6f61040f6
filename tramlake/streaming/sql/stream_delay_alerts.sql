-- Stretches of at least three consecutive late calls.
SELECT trip_id, service_date,
       min(stop_sequence) AS first_sequence,
       max(stop_sequence) AS last_sequence,
       max(delay_minutes) AS max_delay
FROM (
    SELECT *, stop_sequence - row_number() OVER run AS stretch
    FROM stop_times WHERE delay_minutes > 5
    WINDOW run AS (PARTITION BY trip_id, service_date ORDER BY stop_sequence)
)
GROUP BY trip_id, service_date, stretch
HAVING count(*) >= 3
