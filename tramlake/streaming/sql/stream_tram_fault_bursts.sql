-- Chains of at least two openings less than 72 hours apart.
WITH openings AS (
    SELECT *, reported_at >= lag(reported_at) OVER (PARTITION BY tram_id ORDER BY reported_at)
                             + INTERVAL 72 HOUR AS starts_anew
    FROM (SELECT DISTINCT * FROM malfunction_reports WHERE revision = 1 AND tram_id IS NOT NULL)
)
SELECT tram_id,
       min(reported_at) AS first_reported_at,
       max(reported_at) AS last_reported_at,
       count(*) AS reports
FROM (
    SELECT *,
           count(*) FILTER (starts_anew) OVER (PARTITION BY tram_id ORDER BY reported_at) AS burst
    FROM openings
)
GROUP BY tram_id, burst
HAVING count(*) >= 2
