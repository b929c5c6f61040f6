-- Days more than three interquartile ranges above the upper quartile of their line's days, or of
-- all lines' days if it has fewer than eight.
WITH days AS (
    SELECT route_id, service_date, count(delay_minutes) AS measured,
           sum(delay_minutes)::DOUBLE / count(delay_minutes) AS mean_delay,
           count(DISTINCT trip_id) FILTER (reported) AS runs_with_malfunction
    FROM stop_times
    LEFT JOIN (SELECT DISTINCT trip_id, service_date, true AS reported FROM {current_reports})
        USING (trip_id, service_date)
    WHERE delay_minutes IS NOT NULL
    GROUP BY ALL
), lines AS (
    SELECT route_id, sorted, len(sorted) AS n
    FROM (
        SELECT route_id, if(count(*) >= 8, list(mean_delay ORDER BY mean_delay),
                            (SELECT list(mean_delay ORDER BY mean_delay) FROM days)) AS sorted
        FROM days GROUP BY route_id
    )
), limits AS (
    SELECT route_id, sorted[(n + 3) // 4] AS low, sorted[(3 * n + 3) // 4] AS high FROM lines
)
SELECT route_id, service_date, measured, mean_delay, high + 3 * (high - low) AS usual_limit,
       runs_with_malfunction,
       service_date IN (SELECT observed_at::DATE FROM weather WHERE precipitation_mm > 0) AS wet_day
FROM days JOIN limits USING (route_id)
WHERE mean_delay > usual_limit
