-- Each repair's part of each day, and how many others are open when that part begins.
WITH repairs AS (
    SELECT reported_at, reported_at + to_minutes(repair_duration_minutes) AS closed_at
    FROM {current_reports} WHERE repair_duration_minutes > 0
), parts AS (
    SELECT midnight::DATE AS repair_date,
           greatest(reported_at, midnight) AS begins,
           least(closed_at, midnight + INTERVAL 1 DAY) AS ends
    FROM (
        SELECT *, unnest(range(reported_at::DATE::TIMESTAMP, closed_at, INTERVAL 1 DAY)) AS midnight
        FROM repairs
    )
)
SELECT repair_date,
       count(*) AS repairs,
       max((SELECT count(*) FROM repairs WHERE reported_at <= begins AND begins < closed_at))
           AS peak_open,
       sum(epoch_us(ends) - epoch_us(begins)) / 60000000 AS repair_minutes
FROM parts
GROUP BY repair_date
