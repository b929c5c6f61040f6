-- Delay gained between calls whose sequence numbers differ by one.
SELECT from_stop_id, to_stop_id,
       count(*) AS passes,
       sum(gain)::DOUBLE AS total_gain,
       sum(gain)::DOUBLE / count(*) AS mean_gain,
       max(gain)::DOUBLE AS max_gain,
       count(*) FILTER (gain > 0) / count(*) AS worsening_share
FROM (
    SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
           b.delay_minutes - a.delay_minutes AS gain
    FROM stop_times a JOIN stop_times b USING (trip_id, service_date)
    WHERE b.stop_sequence = a.stop_sequence::INT + 1
)
WHERE gain IS NOT NULL
GROUP BY ALL
