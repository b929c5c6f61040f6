-- Each tram's last accepted line.
SELECT id AS id_tram, model, year(production_date)::SMALLINT AS production_year, last_service_date
FROM {judged_tram_lines}
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_no DESC) = 1
