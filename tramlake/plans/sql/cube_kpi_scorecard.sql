-- Both KPIs and the calculated measures of every calendar month, over the facts.
WITH measured AS (
    SELECT year(full_date) AS year, month(full_date) AS month,
           coalesce(sum(delay_minutes), 0) AS delay,
           count(*) FILTER (id_malfunction <> -1) AS faults,
           count(*) FILTER (delay_minutes <= 0) / count(*) AS punctuality,
           avg(is_on_site_repair::INT) FILTER (id_malfunction <> -1) AS on_site_share
    FROM {load_operations_fact}
    GROUP BY ALL
), months AS (
    SELECT *, lag(delay) OVER in_time AS delay_before, lag(faults) OVER in_time AS faults_before
    FROM (SELECT year, month FROM {calendar_months}) LEFT JOIN measured USING (year, month)
    WINDOW in_time AS (ORDER BY year, month)
)
SELECT year, month, delay::DOUBLE AS delay_minutes, faults AS malfunction_operations,
       punctuality, on_site_share,
       CASE WHEN delay <= 0.98 * delay_before THEN 1
            WHEN delay <= delay_before THEN 0
            WHEN delay > delay_before THEN -1 END AS delay_status,
       CASE WHEN faults <= 0.97 * faults_before THEN 1
            WHEN faults <= faults_before THEN 0
            WHEN faults > faults_before THEN -1 END AS malfunction_status
FROM months
