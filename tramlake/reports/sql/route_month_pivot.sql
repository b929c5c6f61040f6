-- Delay on the working days of 2025, lines down and months across.
WITH working AS (
    SELECT route_id, month, coalesce(delay_minutes, 0) AS delay
    FROM {timed_calls}
    WHERE year = 2025 AND isodow(service_date) <= 5
      AND service_date NOT IN (SELECT holiday_date FROM holidays)
)
SELECT route_id, route_short_name,
       (sum(delay) FILTER (month = 1))::DOUBLE AS m01,
       (sum(delay) FILTER (month = 2))::DOUBLE AS m02,
       (sum(delay) FILTER (month = 3))::DOUBLE AS m03,
       (sum(delay) FILTER (month = 4))::DOUBLE AS m04,
       (sum(delay) FILTER (month = 5))::DOUBLE AS m05,
       (sum(delay) FILTER (month = 6))::DOUBLE AS m06,
       (sum(delay) FILTER (month = 7))::DOUBLE AS m07,
       (sum(delay) FILTER (month = 8))::DOUBLE AS m08,
       (sum(delay) FILTER (month = 9))::DOUBLE AS m09,
       (sum(delay) FILTER (month = 10))::DOUBLE AS m10,
       (sum(delay) FILTER (month = 11))::DOUBLE AS m11,
       (sum(delay) FILTER (month = 12))::DOUBLE AS m12,
       sum(delay)::DOUBLE AS year_total
FROM {newest_routes} LEFT JOIN working USING (route_id)
GROUP BY route_id, route_short_name
