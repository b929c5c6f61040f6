-- Every calendar month of every line with operations, against earlier months.
WITH operated AS (
    SELECT route_id, year, month, sum(coalesce(delay_minutes, 0)) AS delay
    FROM {timed_calls} WHERE year BETWEEN 2023 AND 2026
    GROUP BY ALL
), grid AS (
    SELECT *, unnest(range(1, 13))::INT AS month
    FROM (SELECT DISTINCT route_id, unnest(range(2023, 2027))::INT AS year FROM operated)
)
SELECT route_id, year, month, delay::DOUBLE AS delay_minutes,
       (delay - lag(delay) OVER w)::DOUBLE AS change_minutes,
       change_minutes / nullif(lag(delay) OVER w, 0)::DOUBLE AS change_ratio,
       (delay - lag(delay, 12) OVER w)::DOUBLE AS year_change_minutes,
       (sum(delay) OVER (PARTITION BY route_id, year ORDER BY month))::DOUBLE AS year_to_date_delay
FROM grid LEFT JOIN operated USING (route_id, year, month)
WINDOW w AS (PARTITION BY route_id ORDER BY year, month)
