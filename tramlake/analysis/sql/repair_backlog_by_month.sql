-- Every report's state at every month's end, from the revisions recorded until then.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(
        date_trunc('month', min(recorded_at)), max(recorded_at), INTERVAL 1 MONTH))) AS month_end
    FROM malfunction_reports
), known AS (
    SELECT month_end, report_id, arg_max(repair_duration_minutes IS NULL, revision) AS is_open
    FROM month_ends JOIN malfunction_reports ON recorded_at::DATE <= month_end
    GROUP BY ALL
), compared AS (
    SELECT *, lag(is_open, 1, false) OVER (PARTITION BY report_id ORDER BY month_end) AS was_open
    FROM known
)
SELECT year(month_end) AS year, month(month_end) AS month,
       count(*) FILTER (is_open AND NOT was_open) AS added,
       count(*) FILTER (was_open AND NOT is_open) AS cleared,
       count(*) FILTER (is_open) AS backlog
FROM compared
GROUP BY ALL
