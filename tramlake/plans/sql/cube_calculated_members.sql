-- Monthly delay per district, with the month before and both shares taken before the filter.
WITH cells AS (
    SELECT date_trunc('month', full_date) AS month_start, district,
           coalesce(sum(delay_minutes), 0) AS delay
    FROM {wide_facts} GROUP BY ALL
), calculated AS (
    SELECT c.*, p.delay::DOUBLE AS previous_delay,
           c.delay::DOUBLE / nullif(sum(c.delay) OVER (PARTITION BY c.district), 0) AS of_dates,
           c.delay::DOUBLE / nullif(sum(c.delay) OVER (PARTITION BY c.month_start), 0)
               AS of_districts
    FROM cells c
    LEFT JOIN cells p ON p.district IS NOT DISTINCT FROM c.district
                     AND p.month_start = c.month_start - INTERVAL 1 MONTH
)
SELECT threshold, year(month_start) AS year, month(month_start) AS month, district,
       delay::DOUBLE AS delay_minutes, previous_delay,
       of_dates AS share_of_all_dates, of_districts AS share_of_all_districts
FROM calculated JOIN (VALUES (NULL), (1000)) t(threshold) ON coalesce(delay > threshold, true)
