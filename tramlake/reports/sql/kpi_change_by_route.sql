-- Each line's change in delay from the month before, split into traffic and lateness.
WITH months AS (
    SELECT route_id, date_trunc('month', service_date) AS month_start,
           count(*) AS operations, coalesce(sum(delay_minutes), 0) AS delay
    FROM stop_times
    WHERE service_date BETWEEN '2023-01-01' AND '2026-12-31'
    GROUP BY ALL
), months_before AS (
    SELECT route_id, month_start + INTERVAL 1 MONTH AS month_start,
           operations AS operations_before, delay AS delay_before
    FROM months
), changes AS (
    SELECT month_start, route_id, coalesce(delay, 0) - coalesce(delay_before, 0) AS change,
           coalesce(delay - delay_before / operations_before * operations, 0) AS from_lateness
    FROM months FULL JOIN months_before USING (route_id, month_start)
    WHERE month_start IN (SELECT month_start FROM months)
      AND month_start IN (SELECT month_start FROM months_before)
)
SELECT year(month_start) AS year, month(month_start) AS month, route_id,
       change::DOUBLE AS change_minutes, change - from_lateness AS from_traffic, from_lateness,
       change / nullif(sum(change) OVER (PARTITION BY month_start), 0) AS share_of_change
FROM changes
