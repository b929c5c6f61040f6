-- Each document's counts, and what is left without the lines that are frequent in its source.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body, string_split(body, chr(10)) AS lines,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                                 '[^\x20\x09-\x0D]+') AS folded
    FROM (SELECT doc_id, source, md5(body) AS copy, unnest(lines) AS line FROM texts)
    WHERE len(folded) > 0
), of_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS doubles,
           count(*) FILTER (frequent) AS removed, sum(len(folded)) FILTER (frequent) AS lost
    FROM (
        SELECT *, count(DISTINCT copy) OVER (PARTITION BY source, folded)
                  > least(99, greatest(3, 0.002 * count(DISTINCT copy) OVER (PARTITION BY source)))
                  AS frequent
        FROM lines
    )
    GROUP BY doc_id
), of_windows AS (
    SELECT doc_id, len(list_distinct(flatten(list([place, place + 1, place + 2])))) AS repeats
    FROM (
        FROM (SELECT doc_id, generate_subscripts(phrases, 1) AS place, unnest(phrases) AS phrase
              FROM (SELECT doc_id, [words[i : i + 2] FOR i IN range(1, len(words) - 1)] AS phrases
                    FROM texts))
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(doubles, 0) AS n_dup_lines, coalesce(repeats, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 2 * coalesce(lost, 0) <= n_words AS kept,
       coalesce(removed, 0) AS n_removed_lines, n_words - coalesce(lost, 0)::BIGINT AS n_words_left
FROM texts LEFT JOIN of_lines USING (doc_id) LEFT JOIN of_windows USING (doc_id)
