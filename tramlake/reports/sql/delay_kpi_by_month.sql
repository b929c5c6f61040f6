-- Each month's delay against 98% of the month before.
SELECT year, month, delay::DOUBLE AS kpi_value, (earlier * 0.98)::DOUBLE AS kpi_goal,
       CASE WHEN delay <= earlier * 0.98 THEN 1
            WHEN delay <= earlier THEN 0
            WHEN delay > earlier THEN -1 END AS kpi_status
FROM (SELECT *, lag(delay) OVER (ORDER BY year, month) AS earlier FROM {calendar_months})
