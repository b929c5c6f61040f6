-- How each month's facts change from the calls and reports recorded before 2025 to all of them.
WITH earlier AS (
    WITH stop_times AS (FROM stop_times WHERE recorded_at < DATE '2025-01-01'),
         malfunction_reports AS (FROM malfunction_reports WHERE recorded_at < DATE '2025-01-01')
    SELECT id_trip, full_date, stop_sequence, to_json(f)::TEXT AS content
    FROM {load_operations_fact} f
), later AS (
    SELECT *, to_json(f)::TEXT AS content FROM {load_operations_fact} f
)
SELECT year(full_date)::INT AS year, month(full_date)::INT AS month,
       count(e.content) AS rows_before,
       count(*) - count(e.content) AS rows_inserted,
       count(*) FILTER (e.content <> l.content) AS rows_updated,
       sum(coalesce(delay_caused_minutes, 0))::DOUBLE AS delay_caused_minutes
FROM later l
LEFT JOIN earlier e USING (id_trip, full_date, stop_sequence)
GROUP BY ALL
