-- Each report's current state.
SELECT report_id, revision, tram_id, malfunction_id, reported_at, delay_caused_minutes,
       repair_duration_minutes, is_on_site_repair, repair_duration_minutes IS NULL AS is_open
FROM {current_reports}
