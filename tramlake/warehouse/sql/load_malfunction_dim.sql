-- Each malfunction's last accepted line, and member -1 unless a line supplies it.
SELECT id AS id_malfunction, malfunction_type, malfunction_description
FROM (
    SELECT id, malfunction_type, malfunction_description, snapshot_no
    FROM {judged_malfunction_lines} WHERE reason IS NULL
    UNION ALL
    SELECT -1, 'Brak', 'Brak awarii', NULL
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_no DESC NULLS LAST) = 1
