-- How late each month's calls were recorded.
SELECT year, month,
       count(*) AS operations,
       count(*) FILTER (lag_days <= 1) AS prompt_rows,
       count(*) FILTER (lag_days BETWEEN 2 AND 7) AS week_rows,
       count(*) FILTER (lag_days > 7) AS late_rows,
       max(lag_days)::INT AS max_lag_days,
       count(*) FILTER (after_close) AS after_close_rows,
       coalesce(sum(delay_minutes) FILTER (after_close), 0)::DOUBLE AS after_close_delay
FROM (
    SELECT *, recorded_at::DATE - service_date AS lag_days,
           recorded_at >= date_trunc('month', service_date) + INTERVAL 1 MONTH AS after_close
    FROM {timed_calls}
)
GROUP BY year, month
