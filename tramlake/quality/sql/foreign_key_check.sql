-- Null and orphan child rows per relation.
WITH children(relation, id, found) AS (
    SELECT 'stop_times.trip_id', trip_id::TEXT, trip_id IN (SELECT trip_id FROM trips)
    FROM stop_times
    UNION ALL
    SELECT 'stop_times.stop_id', stop_id::TEXT, stop_id IN (SELECT stop_id FROM stops)
    FROM stop_times
    UNION ALL
    SELECT 'stop_times.route_id', route_id::TEXT, route_id IN (SELECT route_id FROM routes)
    FROM stop_times
    UNION ALL
    SELECT 'stop_times.driver_pesel', driver_pesel,
           driver_pesel IN (SELECT driver_pesel FROM driver_exports WHERE driver_pesel IS NOT NULL)
    FROM stop_times
    UNION ALL
    SELECT 'trips.route_id', route_id::TEXT, route_id IN (SELECT route_id FROM routes)
    FROM trips
    UNION ALL
    SELECT 'trips.service_id', service_id::TEXT,
           service_id IN (SELECT service_id FROM calendar_dates)
    FROM trips
    UNION ALL
    SELECT 'routes.agency_id', agency_id::TEXT, agency_id IN (SELECT agency_id FROM agency)
    FROM routes
    UNION ALL
    SELECT 'malfunction_reports.call', trip_id || '/' || service_date || '/' || stop_sequence,
           c.stop_id IS NOT NULL
    FROM malfunction_reports LEFT JOIN stop_times c USING (trip_id, service_date, stop_sequence)
), relations(relation) AS (
    VALUES ('stop_times.trip_id'), ('stop_times.stop_id'), ('stop_times.route_id'),
           ('stop_times.driver_pesel'), ('trips.route_id'), ('trips.service_id'),
           ('routes.agency_id'), ('malfunction_reports.call')
)
SELECT relation,
       count(c.relation) AS child_rows,
       count(c.relation) - count(id) AS null_rows,
       count(id) FILTER (NOT found) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT found) AS orphan_keys
FROM relations
LEFT JOIN children c USING (relation)
GROUP BY relation
