-- The items of which each document holds at least half of the five-word shingles.
-- An item with fewer words is one shingle.
WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS terms
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(terms), 5) AS width FROM texts WHERE doc_id IS NULL AND len(terms) > 0
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, item_id,
           unnest([terms[i : i + width - 1] FOR i IN range(1, len(terms) - width + 2)]) AS shingle
    FROM texts, widths
    WHERE doc_id IS NOT NULL OR width = least(len(terms), 5)
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size
    FROM shingles WHERE doc_id IS NULL
), leaks AS (
    SELECT doc_id, items.item_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle)
    GROUP BY doc_id, items.item_id, size HAVING 100 * count(*) >= 50 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
