-- Totals per hour and part of the day, and overall.
SELECT CASE grouping(time_of_day_category, hour)
           WHEN 0 THEN 'hour' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       time_of_day_category, hour,
       count(*) AS operations,
       coalesce(sum(c.delay_minutes), 0)::DOUBLE AS delay_minutes,
       coalesce(sum(c.delay_minutes), 0)::DOUBLE / nullif(count(*), 0) AS average_delay
FROM {timed_calls} c JOIN {clock_hours} USING (hour)
GROUP BY ROLLUP (time_of_day_category, hour)
