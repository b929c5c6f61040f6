-- The months of the calendar's third year.
SELECT year, month, delay::DOUBLE AS delay_minutes
FROM {calendar_months}
QUALIFY dense_rank() OVER (ORDER BY year) = 3
