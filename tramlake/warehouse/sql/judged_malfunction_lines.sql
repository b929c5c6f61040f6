-- Each catalogue line converted, with the reason for refusing it, if any.
WITH converted AS (
    SELECT *, string_split(line_text, ',') AS f,
           f[2] AS malfunction_type,
           nullif(replace(array_to_string(f[3:], ','), chr(13), ''), '') AS malfunction_description,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
                THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           CASE WHEN len(f) < 3 THEN 'field_count'
                WHEN id IS NULL THEN 'bad_id'
                WHEN malfunction_type = '' THEN 'missing_text'
                WHEN length(malfunction_type) > 100 OR length(malfunction_description) > 255
                    THEN 'too_long' END AS flaw
    FROM malfunctions_csv WHERE line_no <> 1
)
SELECT *, coalesce(flaw, CASE WHEN count(*) OVER (PARTITION BY snapshot_no, id, flaw) > 1
                              THEN 'duplicate_id' END) AS reason
FROM converted
