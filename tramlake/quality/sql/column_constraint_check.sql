-- Null and overlong values per text column.
WITH rules(table_name, column_name, is_required, max_length) AS (
    VALUES ('routes', 'route_short_name', true, 20),
           ('routes', 'route_long_name', true, 255),
           ('routes', 'route_color', false, 7),
           ('stops', 'stop_name', true, 100),
           ('stops', 'stop_code', false, 50),
           ('stops', 'district', false, 100),
           ('trips', 'trip_headsign', true, 255),
           ('trips', 'trip_short_name', false, 50),
           ('driver_exports', 'driver_pesel', true, 11),
           ('driver_exports', 'driver_name', true, 50),
           ('driver_exports', 'driver_surname', true, 50),
           ('driver_exports', 'experience_category', false, 50)
), cells AS (
    SELECT column_name, cell FROM routes
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (route_short_name, route_long_name, route_color))
    UNION ALL
    SELECT column_name, cell FROM stops
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (stop_name, stop_code, district))
    UNION ALL
    SELECT column_name, cell FROM trips
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (trip_headsign, trip_short_name))
    UNION ALL
    SELECT column_name, cell FROM driver_exports
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (driver_pesel, driver_name, driver_surname, experience_category)
    )
)
SELECT table_name, column_name, is_required, max_length,
       count(cells.column_name) - count(cell) AS null_rows,
       count(*) FILTER (length(cell) > max_length) AS too_long_rows,
       max(length(cell))::INT AS longest,
       too_long_rows + if(is_required, null_rows, 0) AS violations
FROM rules LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name, is_required, max_length
