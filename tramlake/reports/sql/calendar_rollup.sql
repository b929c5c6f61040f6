-- Totals per day, month and year, and overall.
SELECT CASE grouping(year, month, day_of_month)
           WHEN 0 THEN 'day' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, month, day_of_month,
       coalesce(sum(d.operations), 0)::BIGINT AS operations,
       coalesce(sum(delay), 0)::DOUBLE AS delay_minutes,
       sum(delay)::DOUBLE / sum(d.operations) AS average_delay
FROM {calendar_days} d
WHERE d.operations IS NOT NULL
GROUP BY ROLLUP (year, month, day_of_month)
