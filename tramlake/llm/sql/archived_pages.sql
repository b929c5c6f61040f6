-- Each page's record: a revisit if a page with a larger id has the same 1,000 bytes or more.
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 1000 AND page_id < largest, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', largest, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           max(page_id) OVER (PARTITION BY payload) AS largest
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
