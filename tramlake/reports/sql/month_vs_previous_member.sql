-- The calendar's fifth month and the one before it.
SELECT (row_number() OVER (ORDER BY year, month) - 1)::INT AS member_position,
       year, month, delay::DOUBLE AS delay_minutes
FROM {calendar_months}
QUALIFY member_position IN (3, 4)
