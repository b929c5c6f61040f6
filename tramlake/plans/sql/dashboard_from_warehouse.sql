-- The four pages of 2025 for the network, its busiest line, and that line's busiest stop.
WITH facts AS MATERIALIZED (
    FROM {wide_facts} WHERE full_date BETWEEN DATE '2024-12-01' AND DATE '2025-12-31'
), of_line AS (
    FROM facts WHERE id_route = (
        SELECT id_route FROM facts WHERE year = 2025 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
), of_stop AS (
    FROM of_line WHERE id_stop = (
        SELECT id_stop FROM of_line WHERE year = 2025 GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
), paged AS (
    SELECT *, unnest(['month', 'route', 'stop', 'malfunction_type']) AS page,
           unnest([strftime(full_date, '%Y-%m'), id_route::TEXT, id_stop::TEXT, malfunction_type])
               AS member
    FROM (
        SELECT 'year' AS selection, * FROM facts
        UNION ALL SELECT 'route', * FROM of_line
        UNION ALL SELECT 'route_stop', * FROM of_stop
    )
), members AS (
    SELECT selection, page, member, year, count(*) AS operations,
           count(*) FILTER (id_malfunction <> -1) AS faults,
           coalesce(sum(delay_minutes), 0) AS delay,
           coalesce(sum(delay_caused_minutes), 0)::DOUBLE AS delay_caused_minutes,
           coalesce(sum(repair_duration_minutes), 0)::BIGINT AS repair_duration_minutes,
           count(*) FILTER (delay_minutes <= 0) / count(*) AS punctuality,
           strftime(min(full_date) - INTERVAL 1 MONTH, '%Y-%m') AS month_before
    FROM paged GROUP BY selection, page, member, year
)
SELECT m.selection, m.page, m.member, m.operations, m.faults AS malfunction_operations,
       m.delay::DOUBLE AS delay_minutes, m.delay_caused_minutes, m.repair_duration_minutes,
       m.punctuality,
       m.faults / nullif(sum(m.faults) OVER (PARTITION BY m.selection, m.page), 0)
           AS malfunction_share,
       CASE WHEN m.delay <= 0.98 * p.delay THEN 1
            WHEN m.delay <= p.delay THEN 0
            WHEN m.delay > p.delay THEN -1 END AS kpi_status
FROM members m
LEFT JOIN members p ON (p.selection, p.page, p.member) = (m.selection, m.page, m.month_before)
                   AND m.page = 'month'
WHERE m.year = 2025
