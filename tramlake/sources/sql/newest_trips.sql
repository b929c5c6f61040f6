-- Each trip at its highest snapshot.
SELECT * FROM trips
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY snapshot_no DESC) = 1
