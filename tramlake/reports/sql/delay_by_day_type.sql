-- Delay per kind of day and hour.
SELECT CASE WHEN service_date IN (SELECT holiday_date FROM holidays) THEN 'holiday'
            WHEN isodow(service_date) >= 6 THEN 'weekend'
            ELSE 'working' END AS day_type,
       hour,
       count(DISTINCT service_date) AS days,
       count(*) AS operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE / count(*) AS average_delay
FROM {timed_calls}
GROUP BY ALL
