-- Repairs on and off site per month.
SELECT year(reported_at)::INT AS year, month(reported_at)::INT AS month,
       count(*) AS reports,
       count(is_on_site_repair) AS decided,
       count(*) FILTER (is_on_site_repair) AS on_site,
       on_site / nullif(decided, 0) AS on_site_share,
       avg(repair_duration_minutes::DOUBLE) FILTER (is_on_site_repair) AS mean_on_site_minutes,
       avg(repair_duration_minutes::DOUBLE) FILTER (NOT is_on_site_repair) AS mean_off_site_minutes
FROM {current_reports}
GROUP BY 1, 2
