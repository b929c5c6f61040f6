-- Delay per grid cell of a hundredth of a degree, and over its neighbourhood.
WITH cells AS (
    SELECT floor(stop_lat * 100)::INT AS cell_lat, floor(stop_lon * 100)::INT AS cell_lon,
           count(DISTINCT stop_id) AS stops,
           count(*) AS operations,
           sum(coalesce(delay_minutes, 0)) AS delay
    FROM stop_times JOIN {newest_stops} USING (stop_id)
    WHERE abs(stop_lat) + abs(stop_lon) > 0
    GROUP BY ALL
)
SELECT c.cell_lat, c.cell_lon, c.stops, c.operations,
       c.delay::DOUBLE / c.operations AS average_delay,
       sum(n.delay)::DOUBLE / sum(n.operations) AS smoothed_delay
FROM cells c
JOIN cells n ON abs(n.cell_lat - c.cell_lat) <= 1 AND abs(n.cell_lon - c.cell_lon) <= 1
GROUP BY ALL
