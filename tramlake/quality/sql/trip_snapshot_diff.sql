-- What happened to each trip between the two snapshots.
WITH paired AS (
    SELECT trip_id, a.snapshot_no AS in_first, b.snapshot_no AS in_second,
           concat_ws(',',
               if(a.route_id IS DISTINCT FROM b.route_id, 'route_id', NULL),
               if(a.service_id IS DISTINCT FROM b.service_id, 'service_id', NULL),
               if(a.trip_headsign IS DISTINCT FROM b.trip_headsign, 'trip_headsign', NULL),
               if(a.trip_short_name IS DISTINCT FROM b.trip_short_name, 'trip_short_name', NULL),
               if(a.direction_id IS DISTINCT FROM b.direction_id, 'direction_id', NULL),
               if(a.wheelchair_accessible IS DISTINCT FROM b.wheelchair_accessible,
                  'wheelchair_accessible', NULL)) AS differing
    FROM (FROM trips WHERE snapshot_no = 1) a
    FULL JOIN (FROM trips WHERE snapshot_no = 2) b USING (trip_id)
)
SELECT trip_id,
       CASE WHEN in_first IS NULL THEN 'added'
            WHEN in_second IS NULL THEN 'removed'
            WHEN differing <> '' THEN 'changed'
            ELSE 'unchanged' END AS change_type,
       if(change_type = 'changed', differing, NULL) AS changed_columns
FROM paired
