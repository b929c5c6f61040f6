-- Delay and operations of the months that have any.
SELECT year, month, delay::DOUBLE AS delay_minutes, operations
FROM {calendar_months}
WHERE operations IS NOT NULL
