-- Stops and hours with at least 0.2% of the seriously late calls.
SELECT stop_id, hour, count(*) AS late_calls, (sum(count(*)) OVER ())::BIGINT AS late_total
FROM {timed_calls}
WHERE delay_minutes > 5 AND arrival IS NOT NULL
GROUP BY stop_id, hour
QUALIFY late_calls * 500 >= late_total
