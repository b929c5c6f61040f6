-- The final driver versions, without id_driver, and what the later exports did to each.
WITH earlier AS (
    WITH driver_exports AS (FROM driver_exports WHERE export_date < DATE '2025-01-01')
    FROM {load_driver_dim}
)
SELECT driver_pesel, row_effective_date, d.row_expiration_date, d.experience_category, d.is_current,
       CASE WHEN e.is_current IS NULL THEN 'inserted'
            WHEN e.is_current AND NOT d.is_current THEN 'expired'
            ELSE 'kept' END AS outcome
FROM {load_driver_dim} d
LEFT JOIN earlier e USING (driver_pesel, row_effective_date)
