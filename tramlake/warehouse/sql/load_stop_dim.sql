-- Each platform's last valid row.
SELECT stop_id AS id_stop, stop_name, stop_lat, stop_lon, stop_code, district
FROM stops
WHERE length(stop_name) <= 100
  AND coalesce(length(stop_code), 0) <= 50
  AND coalesce(length(district), 0) <= 100
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY snapshot_no DESC) = 1
