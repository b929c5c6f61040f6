-- Shortest paths over median riding times. Step k holds the best paths of at most k links.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.stop_id, b.stop_id AS next_stop_id,
           list_sort(list(b.actual - a.actual))[(count(*) + 1) // 2] AS duration
    FROM {timed_calls} a JOIN {timed_calls} b USING (trip_id, service_date)
    WHERE b.stop_sequence = a.stop_sequence::INT + 1
      AND a.stop_id <> b.stop_id AND b.actual > a.actual
    GROUP BY ALL
), paths(step, stop_id, total, hops) AS (
    SELECT 0, stop_id, 0::DECIMAL(24, 2), 0 FROM {busiest_stop}
    UNION ALL
    SELECT * FROM (
        SELECT step + 1, stop_id, total, hops FROM paths
        UNION ALL
        SELECT step + 1, next_stop_id, total + duration, hops + 1
        FROM paths JOIN links USING (stop_id)
    )
    WHERE EXISTS (FROM paths WHERE hops = step)
    QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY total, hops) = 1
)
SELECT stop_id, total::DOUBLE AS travel_seconds, hops AS links
FROM paths
QUALIFY step = max(step) OVER ()
