-- Each line's last valid row.
SELECT route_id AS id_route, route_short_name, route_long_name, route_color
FROM routes
WHERE length(route_short_name) <= 20
  AND length(route_long_name) <= 255
  AND coalesce(length(route_color), 0) <= 7
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY snapshot_no DESC) = 1
