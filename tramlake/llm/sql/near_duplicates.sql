-- The smallest id that each document reaches through pairs sharing 80% of their four-word shingles.
WITH RECURSIVE sets AS (
    SELECT doc_id, coalesce(len(shingles), 0) AS n_shingles, shingles
    FROM (
        SELECT doc_id, list_distinct([array_to_string(words[i : i + 3], ' ')
                                      FOR i IN range(1, greatest(len(words) - 2, 2))
                                      IF len(words) > 0]) AS shingles
        FROM (
            SELECT doc_id, regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+') AS words
            FROM documents
        )
    )
), members AS MATERIALIZED (
    SELECT doc_id, n_shingles AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS neighbour
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
