-- One row per minute of the day, with the calls planned in it.
SELECT range::INT AS id_time,
       printf('%02d:%02d', range // 60, range % 60) AS full_time,
       h.hour::SMALLINT AS hour,
       (range % 60)::SMALLINT AS minute,
       time_of_day_category,
       count(c.arrival) AS planned_calls
FROM range(1440)
JOIN {clock_hours} h ON h.hour = range // 60
LEFT JOIN {timed_calls} c ON c.arrival // 60 % 1440 = range
GROUP BY ALL
