-- Every call in each of the four windows that hold its actual arrival.
SELECT route_id,
       time_bucket(INTERVAL 15 MINUTE, service_date + to_milliseconds((actual * 1000)::BIGINT))
           - to_minutes(minutes_back) AS window_start,
       count(*) AS operations,
       count(*) FILTER (delay_minutes > 5) AS late_operations,
       sum(delay_minutes)::DOUBLE / count(*) AS mean_delay,
       max(delay_minutes)::DOUBLE AS max_delay
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM {timed_calls})
WHERE actual IS NOT NULL
GROUP BY ALL
