-- Each trip's last valid row, with its codes as flags.
SELECT trip_id AS id_trip, trip_headsign, trip_short_name,
       t.direction_id = 1 AS direction_id,
       coalesce(t.wheelchair_accessible = 1, false) AS wheelchair_accessible
FROM trips t
WHERE length(trip_headsign) <= 255
  AND coalesce(length(trip_short_name), 0) <= 50
  AND t.direction_id IN (0, 1)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY snapshot_no DESC) = 1
