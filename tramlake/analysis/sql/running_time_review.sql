-- The 85th percentile of the delay gained on each segment in each part of the day.
SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, time_of_day_category,
       count(*) AS passes,
       sum(b.arrival - a.departure)::DOUBLE / count(*) / 60 AS mean_planned_minutes,
       list_sort(list(b.delay_minutes - a.delay_minutes))[(85 * count(*) + 99) // 100]
           AS padding_minutes
FROM {timed_calls} a
JOIN {timed_calls} b USING (trip_id, service_date)
JOIN {clock_hours} h ON h.hour = b.hour
WHERE b.stop_sequence = a.stop_sequence::INT + 1
  AND a.actual IS NOT NULL AND a.departure IS NOT NULL AND b.actual IS NOT NULL
GROUP BY 1, 2, 3
