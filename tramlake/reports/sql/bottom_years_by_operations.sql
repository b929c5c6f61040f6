-- The three years with the fewest operations, empty ones first.
SELECT row_number() OVER (ORDER BY operations NULLS FIRST, year)::INT AS position, year, operations
FROM (SELECT year, sum(operations)::BIGINT AS operations FROM {calendar_months} GROUP BY year)
QUALIFY position <= 3
