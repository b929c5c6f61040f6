-- The facts that differ between a load without the late files and a fresh load of everything.
WITH earlier AS (
    WITH routes AS (FROM routes WHERE snapshot_no <> 1),
         stops AS (FROM stops WHERE snapshot_no <> 1),
         trips AS (FROM trips WHERE snapshot_no <> 1),
         trams_csv AS (
             FROM trams_csv
             QUALIFY snapshot_no <> 1
                  OR file_name < max(file_name) OVER (PARTITION BY snapshot_no)),
         malfunctions_csv AS (
             FROM malfunctions_csv
             QUALIFY snapshot_no <> 1
                  OR file_name < max(file_name) OVER (PARTITION BY snapshot_no)),
         driver_exports AS (FROM driver_exports WHERE export_date <> DATE '2024-01-01')
    FROM {load_operations_fact}
)
SELECT id_trip, full_date, stop_sequence,
       CASE WHEN e.id_malfunction IS NULL THEN 'released'
            WHEN l.id_malfunction IS NULL THEN 'withdrawn'
            ELSE 'rekeyed' END AS change,
       e.id_malfunction AS old_malfunction, l.id_malfunction AS new_malfunction,
       e.row_effective_date AS old_effective_date, l.row_effective_date AS new_effective_date
FROM earlier e FULL JOIN {load_operations_fact} l USING (id_trip, full_date, stop_sequence)
WHERE old_malfunction IS DISTINCT FROM new_malfunction
   OR old_effective_date IS DISTINCT FROM new_effective_date
