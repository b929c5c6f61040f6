-- Each report beside all calls of other runs at its stop.
WITH neighbours AS (
    SELECT report_id, c.stop_id, n.delay_minutes,
           planned_at < reported_at AS is_before
    FROM {current_reports}
    JOIN stop_times c USING (trip_id, service_date, stop_sequence)
    LEFT JOIN (FROM {timed_calls} WHERE actual IS NOT NULL) n
           ON n.stop_id = c.stop_id
          AND (n.trip_id, n.service_date) <> (c.trip_id, c.service_date)
          AND planned_at >= reported_at - INTERVAL 30 MINUTE
          AND planned_at < reported_at + INTERVAL 30 MINUTE
)
SELECT report_id, stop_id,
       count(*) FILTER (is_before) AS calls_before,
       count(*) FILTER (NOT is_before) AS calls_after,
       (sum(delay_minutes) FILTER (is_before))::DOUBLE / calls_before AS mean_delay_before,
       (sum(delay_minutes) FILTER (NOT is_before))::DOUBLE / calls_after AS mean_delay_after
FROM neighbours
GROUP BY report_id, stop_id
