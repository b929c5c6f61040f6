-- The facts per month, as an uninterrupted load gives them.
SELECT year(full_date)::INT AS year, month(full_date)::INT AS month,
       count(*) AS operations,
       count(*) AS distinct_fact_ids,
       sum(coalesce(delay_minutes, 0))::DOUBLE AS delay_minutes
FROM {load_operations_fact}
GROUP BY ALL
