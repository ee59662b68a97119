WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           unhex(sha1(payload))::BIT::VARCHAR AS bits,
           row_number() OVER (PARTITION BY payload ORDER BY page_id NULLS LAST) AS place,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(list_transform(range(32), lambda digit:
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * digit + 1, 5))::INTEGER]
       ), '') AS payload_digest,
       CASE WHEN place = 1 THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN place > 1 THEN first_id END AS refers_to
FROM payloads
