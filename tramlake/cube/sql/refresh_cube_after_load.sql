-- The monthly summary of all calls, marking the months that received calls from 2025 on.
SELECT year, month, route_id, stop_id,
       count(*) AS operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE AS delay_minutes,
       max(max(recorded_at)) OVER (PARTITION BY year, month) >= DATE '2025-01-01' AS refreshed
FROM {timed_calls}
GROUP BY year, month, route_id, stop_id
