-- One row per day of 2023 to 2026.
SELECT strftime(full_date, '%Y%m%d')::INT AS id_date,
       full_date,
       day(full_date)::SMALLINT AS day_of_month,
       month(full_date)::SMALLINT AS month,
       monthname(full_date) AS month_name,
       year(full_date)::SMALLINT AS year,
       isodow(full_date)::SMALLINT AS day_of_week,
       dayname(full_date) AS day_of_week_name,
       isodow(full_date) <= 5 AND full_date NOT IN (SELECT holiday_date FROM holidays)
           AS is_working_day,
       (SELECT left(min(h.holiday_name), 100) FROM holidays h WHERE h.holiday_date = full_date)
           AS holiday_name
FROM (
    SELECT range::DATE AS full_date FROM range(DATE '2023-01-01', DATE '2027-01-01', INTERVAL 1 DAY)
)
