-- Every call with its planned times in seconds after midnight, null where unreadable.
SELECT *,
       year(service_date)::INT AS year,
       month(service_date)::INT AS month,
       (arrival // 3600 % 24)::INT AS hour,
       arrival + delay_minutes * 60 AS actual,
       service_date + to_seconds(arrival) AS planned_at
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(TRY_CAST(arrival_time AS INTERVAL))::BIGINT END AS arrival,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
                THEN epoch(TRY_CAST(departure_time AS INTERVAL))::BIGINT END AS departure
    FROM stop_times
)
