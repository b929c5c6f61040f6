-- Calls and reports per tram model and production decade.
SELECT model, (production_year // 10 * 10)::INT AS production_decade,
       count(*) AS trams,
       coalesce(sum(calls), 0)::BIGINT AS operations,
       coalesce(sum(faults), 0)::BIGINT AS reports,
       sum(delay)::DOUBLE / sum(calls) AS average_delay,
       1000 * coalesce(sum(faults), 0) / sum(calls) AS reports_per_1000
FROM (SELECT *, id_tram::TEXT AS tram_id FROM {load_tram_dim})
LEFT JOIN (
    SELECT tram_id, count(*) AS calls, sum(coalesce(delay_minutes, 0)) AS delay
    FROM stop_times GROUP BY tram_id
) USING (tram_id)
LEFT JOIN (
    SELECT tram_id, count(*) AS faults FROM {current_reports} GROUP BY tram_id
) USING (tram_id)
GROUP BY 1, 2
