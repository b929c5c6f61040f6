-- Every month with every district and every hour with every tram model, with or without facts.
WITH grid AS (
    SELECT 'month_by_district' AS request, period, member
    FROM (SELECT DISTINCT strftime(full_date, '%Y-%m') AS period FROM {load_date_dim}),
         (SELECT DISTINCT district AS member FROM {load_stop_dim})
    UNION ALL
    SELECT 'hour_by_model', printf('%02d', range), model
    FROM range(24), (SELECT DISTINCT model FROM {load_tram_dim})
), facts AS MATERIALIZED (FROM {wide_facts}), placed AS (
    SELECT 'month_by_district' AS request, strftime(full_date, '%Y-%m') AS period,
           district AS member, coalesce(delay_minutes, 0) AS delay
    FROM facts
    UNION ALL
    SELECT 'hour_by_model', left(full_time, 2), model, coalesce(delay_minutes, 0) FROM facts
)
SELECT g.request, g.period, g.member,
       nullif(count(delay), 0) AS operations, sum(delay)::DOUBLE AS delay_minutes
FROM grid g
LEFT JOIN placed p
    ON g.request = p.request AND g.period = p.period AND g.member IS NOT DISTINCT FROM p.member
GROUP BY ALL
