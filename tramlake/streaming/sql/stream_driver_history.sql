-- The driver versions of all exports.
SELECT driver_pesel, row_effective_date, row_expiration_date, experience_category, is_current
FROM {load_driver_dim}
