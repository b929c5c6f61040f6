-- The delays at fixed positions in each line's sorted list, and in that of all lines.
SELECT route_id, measured,
       delays[(50 * measured + 99) // 100] AS p50,
       delays[(90 * measured + 99) // 100] AS p90,
       delays[(99 * measured + 99) // 100] AS p99,
       delays[measured] AS max_delay
FROM (
    SELECT route_id, count(*) AS measured, list_sort(list(delay_minutes)) AS delays
    FROM stop_times WHERE delay_minutes IS NOT NULL
    GROUP BY ROLLUP (route_id)
)
WHERE measured > 0
