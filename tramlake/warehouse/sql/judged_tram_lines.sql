-- Each fleet line converted, with the reason for refusing it, if any.
WITH split AS (
    SELECT *, string_split(line_text, ',') AS f,
           trim(f[3], ' ') AS produced,
           trim(replace(array_to_string(f[4:], ','), chr(13), ''), ' ') AS serviced
    FROM trams_csv WHERE line_no <> 1
), converted AS (
    SELECT *, f[2] AS model,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]{1,18} *')
                THEN TRY_CAST(f[1] AS BIGINT) END AS id,
           CASE WHEN regexp_full_match(produced, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND produced >= '0001'
                THEN TRY_CAST(produced AS DATE) END AS production_date,
           CASE WHEN regexp_full_match(serviced, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND serviced >= '0001'
                THEN TRY_CAST(serviced AS DATE) END AS last_service_date,
           CASE WHEN len(f) < 4 THEN 'field_count'
                WHEN id IS NULL THEN 'bad_id'
                WHEN model = '' THEN 'missing_text'
                WHEN length(model) > 100 THEN 'too_long'
                WHEN production_date IS NULL OR (serviced <> '' AND last_service_date IS NULL)
                    THEN 'bad_date' END AS flaw
    FROM split
)
SELECT *, coalesce(flaw, CASE WHEN count(*) OVER (PARTITION BY snapshot_no, id, flaw) > 1
                              THEN 'duplicate_id' END) AS reason
FROM converted
