-- Operations and exact delay of every calendar day, null for an empty one.
SELECT full_date, d.year::INT AS year, d.month::INT AS month, day_of_month::INT AS day_of_month,
       operations, delay
FROM {load_date_dim} d
LEFT JOIN (
    SELECT service_date AS full_date, count(*) AS operations,
           sum(coalesce(delay_minutes, 0)) AS delay
    FROM stop_times GROUP BY service_date
) USING (full_date)
