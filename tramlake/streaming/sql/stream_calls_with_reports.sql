-- Each revision with its call, if that was recorded within a day of it.
SELECT DISTINCT report_id, revision, c.trip_id IS NOT NULL AS matched,
                route_id, stop_id, delay_minutes
FROM malfunction_reports r
LEFT JOIN stop_times c
       ON c.trip_id = r.trip_id AND c.service_date = r.service_date
      AND c.stop_sequence = r.stop_sequence
      AND c.recorded_at BETWEEN r.recorded_at - INTERVAL 24 HOUR
                            AND r.recorded_at + INTERVAL 24 HOUR
