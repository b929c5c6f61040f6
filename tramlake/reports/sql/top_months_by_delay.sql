-- The five months with the most delay.
SELECT row_number() OVER (ORDER BY delay DESC NULLS LAST, year, month)::INT AS position,
       year, month, delay::DOUBLE AS delay_minutes
FROM {calendar_months}
QUALIFY position <= 5
