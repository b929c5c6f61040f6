-- One row per driver version, without the generated id_driver.
WITH cleaned AS (
    SELECT * REPLACE (nullif(replace(experience_category, chr(13), ''), '') AS experience_category)
    FROM driver_exports
), daily AS (
    SELECT * FROM cleaned
    WHERE regexp_full_match(driver_pesel, '[0-9]{11}')
      AND length(driver_name) <= 50
      AND length(driver_surname) <= 50
      AND coalesce(length(experience_category), 0) <= 50
    QUALIFY export_row_id = max(export_row_id) OVER (PARTITION BY driver_pesel, export_date)
), openings AS (
    SELECT driver_pesel, experience_category, export_date AS row_effective_date
    FROM daily
    WINDOW w AS (PARTITION BY driver_pesel ORDER BY export_date)
    QUALIFY row_number() OVER w = 1
         OR experience_category IS DISTINCT FROM lag(experience_category) OVER w
), spans AS (
    SELECT *, lead(row_effective_date) OVER (PARTITION BY driver_pesel ORDER BY row_effective_date)
                  AS row_expiration_date
    FROM openings
)
SELECT s.driver_pesel,
       arg_max(d.driver_name, d.export_date) AS driver_name,
       arg_max(d.driver_surname, d.export_date) AS driver_surname,
       s.experience_category, row_effective_date, row_expiration_date,
       row_expiration_date IS NULL AS is_current
FROM spans s
JOIN daily d
  ON d.driver_pesel = s.driver_pesel
 AND d.export_date < coalesce(row_expiration_date, DATE 'infinity')
GROUP BY ALL
