-- Each month's reports against 97% of the month before.
WITH months AS (
    SELECT year, month, nullif(count(report_id), 0) AS kpi_value
    FROM (SELECT DISTINCT year::INT AS year, month::INT AS month FROM {load_date_dim})
    LEFT JOIN {current_reports} ON year(reported_at) = year AND month(reported_at) = month
    GROUP BY year, month
)
SELECT year, month, kpi_value, (earlier * 0.97)::DOUBLE AS kpi_goal,
       CASE WHEN kpi_value <= earlier * 0.97 THEN 1
            WHEN kpi_value <= earlier THEN 0
            WHEN kpi_value > earlier THEN -1 END AS kpi_status
FROM (SELECT *, lag(kpi_value) OVER (ORDER BY year, month) AS earlier FROM months)
