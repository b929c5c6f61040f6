-- Every pair of a tram's bookings whose spans overlap.
WITH bookings AS (
    SELECT tram_id, service_date, trip_id, min(planned_at) AS begins, max(planned_at) AS ends
    FROM {timed_calls}
    WHERE arrival IS NOT NULL
    GROUP BY ALL
)
SELECT tram_id,
       a.service_date AS first_date, a.trip_id AS first_trip_id,
       b.service_date AS second_date, b.trip_id AS second_trip_id,
       date_diff('second', greatest(a.begins, b.begins), least(a.ends, b.ends)) AS overlap_seconds
FROM bookings a JOIN bookings b USING (tram_id)
WHERE (a.service_date, a.trip_id) < (b.service_date, b.trip_id) AND overlap_seconds > 0
