-- Every calendar day with trailing averages.
SELECT full_date, operations, delay::DOUBLE AS delay_minutes,
       (sum(delay) OVER one_week)::DOUBLE / sum(operations) OVER one_week AS average_7d,
       (sum(delay) OVER four_weeks)::DOUBLE / sum(operations) OVER four_weeks AS average_28d
FROM {calendar_days}
WINDOW one_week AS (ORDER BY full_date ROWS 6 PRECEDING),
       four_weeks AS (ORDER BY full_date ROWS 27 PRECEDING)
