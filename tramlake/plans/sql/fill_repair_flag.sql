-- Catalogue entries and their facts by fault type, and by whether any report was repaired on site.
SELECT malfunction_type, on_site_repair_possible, count(*) AS catalogue_entries,
       sum(operations)::BIGINT AS operations, sum(caused)::DOUBLE AS delay_caused_minutes,
       sum(repairs)::BIGINT AS repair_duration_minutes
FROM {load_malfunction_dim} m
LEFT JOIN (
    SELECT malfunction_id, bool_or(coalesce(is_on_site_repair, false)) AS on_site_repair_possible
    FROM {current_reports} GROUP BY ALL
) ON malfunction_id = m.id_malfunction::TEXT
LEFT JOIN (
    SELECT id_malfunction, count(*) AS operations, coalesce(sum(delay_caused_minutes), 0) AS caused,
           coalesce(sum(repair_duration_minutes), 0) AS repairs
    FROM {load_operations_fact} GROUP BY ALL
) USING (id_malfunction)
GROUP BY ALL
