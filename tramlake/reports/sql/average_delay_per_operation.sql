-- Total and average delay of the months of 2024.
SELECT year, month, delay::DOUBLE AS delay_minutes, delay::DOUBLE / operations AS average_delay
FROM {calendar_months}
WHERE year = 2024
