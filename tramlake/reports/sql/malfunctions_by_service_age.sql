-- Calls and reports by the time since their tram's latest known service; null without one.
WITH services AS (
    SELECT DISTINCT id::TEXT AS tram_id, last_service_date
    FROM {judged_tram_lines}
    WHERE reason IS NULL AND last_service_date IS NOT NULL
), events AS (
    SELECT tram_id, service_date AS day, 1 AS operations, 0 AS reports FROM stop_times
    UNION ALL
    SELECT tram_id, reported_at::DATE, 0, 1 FROM {current_reports}
)
SELECT (day - last_service_date) // 90 * 90 AS days_since_service,
       count(DISTINCT events.tram_id) AS trams,
       sum(operations)::BIGINT AS operations, sum(reports)::BIGINT AS reports,
       1000 * sum(reports) / nullif(sum(operations), 0) AS reports_per_1000
FROM events
ASOF LEFT JOIN services ON events.tram_id = services.tram_id AND day >= last_service_date
GROUP BY ALL
