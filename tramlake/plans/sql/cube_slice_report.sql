-- The working days of 2025 by tram model and driver experience.
SELECT model, experience_category,
       count(*) AS operations,
       count(*) FILTER (id_malfunction <> -1) AS malfunction_operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE / count(*) AS average_delay,
       count(*) FILTER (delay_minutes <= 0) / count(*) AS punctuality,
       avg(is_on_site_repair::INT) FILTER (id_malfunction <> -1) AS on_site_share
FROM {wide_facts}
WHERE year = 2025 AND is_working_day
GROUP BY model, experience_category
