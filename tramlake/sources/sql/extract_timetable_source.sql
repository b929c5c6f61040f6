-- Rows, distinct ids, null cells and characters of each timetable table.
WITH cells(table_name, id, texts, others) AS (
    SELECT 'agency', agency_id, [agency_name, agency_url, agency_timezone], [agency_id::TEXT]
    FROM agency
    UNION ALL
    SELECT 'routes', route_id, [route_short_name, route_long_name, route_color],
           [route_id::TEXT, snapshot_no::TEXT, agency_id::TEXT]
    FROM routes
    UNION ALL
    SELECT 'calendar_dates', service_id, [],
           [service_id::TEXT, service_date::TEXT, exception_type::TEXT]
    FROM calendar_dates
    UNION ALL
    SELECT 'trips', trip_id, [trip_headsign, trip_short_name],
           [trip_id::TEXT, snapshot_no::TEXT, route_id::TEXT, service_id::TEXT,
            direction_id::TEXT, wheelchair_accessible::TEXT]
    FROM trips
    UNION ALL
    SELECT 'stops', stop_id, [stop_name, stop_code, district],
           [stop_id::TEXT, snapshot_no::TEXT, stop_lat::TEXT, stop_lon::TEXT]
    FROM stops
    UNION ALL
    SELECT 'stop_times', trip_id, [tram_id, driver_pesel, arrival_time, departure_time],
           [trip_id::TEXT, service_date::TEXT, stop_sequence::TEXT, stop_id::TEXT, route_id::TEXT,
            delay_minutes::TEXT, pickup_type::TEXT, drop_off_type::TEXT, recorded_at::TEXT]
    FROM stop_times
)
SELECT table_name,
       count(others) AS row_count,
       count(DISTINCT id) AS distinct_ids,
       coalesce(sum(len(texts || others) - list_count(texts || others)), 0)::BIGINT AS null_cells,
       coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_characters
FROM unnest(['agency', 'routes', 'calendar_dates', 'trips', 'stops', 'stop_times']) AS t(table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
