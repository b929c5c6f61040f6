-- Each line's months against the calendar month before.
WITH months AS (
    SELECT route_id, year, month, count(*) AS operations,
           sum(coalesce(delay_minutes, 0))::DECIMAL(24, 2) AS delay
    FROM {timed_calls} GROUP BY ALL
)
SELECT m.route_id, m.year, m.month, m.operations, m.delay::DOUBLE AS delay_minutes,
       CASE WHEN m.delay <= p.delay * 0.98 THEN 1
            WHEN m.delay <= p.delay THEN 0
            WHEN m.delay > p.delay THEN -1 END AS kpi_status
FROM months m
LEFT JOIN months p ON p.route_id = m.route_id AND p.year * 12 + p.month = m.year * 12 + m.month - 1
