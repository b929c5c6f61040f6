-- All runs ranked by lateness and cut into a hundred buckets.
WITH ranked AS (
    SELECT sum(greatest(delay_minutes, 0)) AS lateness,
           (row_number() OVER (ORDER BY lateness DESC) - 1) * 100 // count(*) OVER () + 1 AS bucket
    FROM stop_times GROUP BY trip_id, service_date
)
SELECT bucket::INT AS bucket,
       count(*) AS runs,
       sum(lateness)::DOUBLE AS lateness_minutes,
       min(lateness)::DOUBLE AS min_lateness,
       (sum(sum(lateness)) OVER (ORDER BY bucket))::DOUBLE
           / nullif(sum(sum(lateness)) OVER (), 0)::DOUBLE AS cumulative_share
FROM ranked
GROUP BY bucket
