-- Each line at its highest snapshot.
SELECT * FROM routes
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY snapshot_no DESC) = 1
