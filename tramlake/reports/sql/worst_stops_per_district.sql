-- The three stops with the most delay per district and year.
SELECT district, year,
       row_number() OVER (PARTITION BY district, year ORDER BY delay DESC, stop_id)::INT
           AS position,
       stop_id, stop_name, delay::DOUBLE AS delay_minutes,
       delay::DOUBLE / nullif(sum(delay) OVER (PARTITION BY district, year), 0)::DOUBLE
           AS share_of_district
FROM (
    SELECT stop_id, year, sum(coalesce(delay_minutes, 0)) AS delay FROM {timed_calls} GROUP BY ALL
)
LEFT JOIN {newest_stops} USING (stop_id)
QUALIFY position <= 3
