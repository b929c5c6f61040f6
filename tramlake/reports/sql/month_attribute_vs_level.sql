-- Each month beside the same month number of all years.
SELECT year, month, delay::DOUBLE AS delay_minutes,
       (sum(operations) OVER same_month)::BIGINT AS all_years_operations,
       (sum(delay) OVER same_month)::DOUBLE AS all_years_delay,
       all_years_delay / all_years_operations
           / nullif((sum(delay) OVER ())::DOUBLE / sum(operations) OVER (), 0) AS seasonal_index
FROM {calendar_months}
WINDOW same_month AS (PARTITION BY month)
