-- Each year's share of all delay. The label is worked out in whole hundredths of a percent.
WITH years AS (
    SELECT year, sum(delay) AS part, sum(sum(delay)) OVER () AS whole
    FROM {calendar_months} GROUP BY year
), shares AS (
    SELECT *, sign(part) * sign(whole)
              * ((abs(part) * 2000000 + abs(whole) * 100)::HUGEINT
                 // nullif(abs(whole) * 200, 0)::HUGEINT)::BIGINT AS hundredths
    FROM years
)
SELECT year, part::DOUBLE AS delay_minutes,
       part::DOUBLE / nullif(whole, 0)::DOUBLE AS share,
       (hundredths * 0.01)::TEXT || '%' AS share_label
FROM shares
