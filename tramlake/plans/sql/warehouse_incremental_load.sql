-- How each table changes from the first snapshot to all source rows.
WITH earlier AS (
    WITH routes AS (FROM routes WHERE snapshot_no = 1),
         stops AS (FROM stops WHERE snapshot_no = 1),
         trips AS (FROM trips WHERE snapshot_no = 1),
         trams_csv AS (FROM trams_csv WHERE snapshot_no = 1),
         malfunctions_csv AS (FROM malfunctions_csv WHERE snapshot_no = 1),
         driver_exports AS (FROM driver_exports WHERE export_date < DATE '2025-01-01'),
         stop_times AS (FROM stop_times WHERE recorded_at < DATE '2025-01-01'),
         malfunction_reports AS (FROM malfunction_reports WHERE recorded_at < DATE '2025-01-01')
    FROM {star_rows}
)
SELECT table_name,
       count(e.content) AS rows_before,
       count(l.content) - count(e.content) AS rows_inserted,
       count(*) FILTER (e.content <> l.content) AS rows_updated,
       count(l.content) AS rows_after
FROM {load_stages}
LEFT JOIN {star_rows} l USING (table_name)
LEFT JOIN earlier e USING (table_name, identity)
GROUP BY table_name
