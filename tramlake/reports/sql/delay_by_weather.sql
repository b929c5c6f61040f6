-- Delay by the latest observation less than six hours before the planned arrival.
SELECT CASE WHEN planned_at < observed_at + INTERVAL 6 HOUR
            THEN nullif(lower(trim(w.conditions, ' ')), '') END AS conditions,
       count(*) AS operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE / count(*) AS average_delay,
       count(*) FILTER (delay_minutes <= 0) / count(*) AS punctuality
FROM {timed_calls}
ASOF LEFT JOIN (SELECT DISTINCT * FROM weather) w ON planned_at >= observed_at
GROUP BY 1
