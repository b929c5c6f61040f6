-- Gaps between a tram's reports, and between those of the same fault.
SELECT tram_id,
       count(*) AS reports,
       sum(gap)::DOUBLE / count(gap) / 3600000000 AS mean_gap_hours,
       max(gap) / 3600000000 AS max_gap_hours,
       count(malfunction_id) FILTER (fault_gap <= 168 * 3600000000) AS repeat_faults
FROM (
    SELECT tram_id, malfunction_id,
           epoch_us(reported_at) - lag(epoch_us(reported_at)) OVER of_tram AS gap,
           epoch_us(reported_at) - lag(epoch_us(reported_at)) OVER of_fault AS fault_gap
    FROM {current_reports} WHERE tram_id IS NOT NULL
    WINDOW of_tram AS (PARTITION BY tram_id ORDER BY reported_at, report_id),
           of_fault AS (PARTITION BY tram_id, malfunction_id ORDER BY reported_at, report_id)
)
GROUP BY tram_id
