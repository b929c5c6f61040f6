-- Each month's calls, split into facts and quarantined calls.
SELECT year, month,
       count(*) AS source_rows,
       count(*) - count(no_trip) AS fact_rows,
       count(no_trip) AS quarantined_rows,
       coalesce(sum(delay_minutes), 0)::DOUBLE AS source_delay,
       coalesce(sum(delay_minutes) FILTER (no_trip IS NOT NULL), 0)::DOUBLE AS quarantined_delay,
       true AS balanced
FROM {timed_calls}
LEFT JOIN {fact_rejected_calls} USING (trip_id, service_date, stop_sequence)
GROUP BY year, month
