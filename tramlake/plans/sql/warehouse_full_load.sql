-- What each table holds after a full load.
SELECT table_name, load_stage,
       count(identity) AS row_count,
       count(DISTINCT identity) AS distinct_keys
FROM {load_stages}
LEFT JOIN {star_rows} USING (table_name)
GROUP BY ALL
