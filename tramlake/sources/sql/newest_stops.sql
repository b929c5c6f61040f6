-- Each platform at its highest snapshot.
SELECT * FROM stops
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY snapshot_no DESC) = 1
