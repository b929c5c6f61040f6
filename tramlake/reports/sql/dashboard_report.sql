-- The months of 2025 for all calls, the busiest line, and that line's busiest stop.
WITH calls AS (
    FROM {timed_calls} WHERE year = 2025
), line AS (
    SELECT route_id FROM calls GROUP BY route_id ORDER BY count(*) DESC, route_id LIMIT 1
), platform AS (
    SELECT stop_id FROM calls JOIN line USING (route_id)
    GROUP BY stop_id ORDER BY count(*) DESC, stop_id LIMIT 1
), selections(selection, route_id, stop_id) AS (
    SELECT 'year', NULL::BIGINT, NULL::BIGINT
    UNION ALL SELECT 'route', (FROM line), NULL
    UNION ALL SELECT 'route_stop', (FROM line), (FROM platform)
)
SELECT selection, s.month, s.route_id, s.stop_id,
       nullif(count(trip_id), 0) AS operations,
       (sum(coalesce(c.delay_minutes, 0)) FILTER (trip_id IS NOT NULL))::DOUBLE AS delay_minutes,
       count(*) FILTER (c.delay_minutes <= 0) / operations AS punctuality
FROM (SELECT *, unnest(range(1, 13))::INT AS month FROM selections) s
LEFT JOIN calls c
       ON c.month = s.month
      AND c.route_id = coalesce(s.route_id, c.route_id)
      AND c.stop_id = coalesce(s.stop_id, c.stop_id)
GROUP BY selection, s.month, s.route_id, s.stop_id
