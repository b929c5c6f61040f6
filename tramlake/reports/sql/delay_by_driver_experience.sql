-- Delay by the driver version in force on the day.
SELECT year(service_date)::INT AS year, experience_category,
       count(DISTINCT driver_pesel) AS drivers,
       count(*) AS operations,
       sum(coalesce(delay_minutes, 0))::DOUBLE / count(*) AS average_delay
FROM stop_times JOIN {load_driver_dim} USING (driver_pesel)
WHERE service_date >= row_effective_date
  AND service_date < coalesce(row_expiration_date, DATE 'infinity')
GROUP BY ALL
