-- Operations and exact delay of every calendar month, null for an empty one.
SELECT year, month, sum(operations)::BIGINT AS operations, sum(delay)::DECIMAL(24, 2) AS delay
FROM {calendar_days}
GROUP BY year, month
