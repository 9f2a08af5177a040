-- What each page's record must say after it is written and read back.
SELECT page_id, payload_bytes, payload_digest,
    if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
        payload_bytes >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM (
        SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
            sha1(payload) AS payload_digest
        FROM pages
    )
)
