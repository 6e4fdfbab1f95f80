WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           row_number() OVER (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST) AS copy
    FROM pages
)
SELECT page_id, payload_bytes,
       -- Every five hexadecimal digits make four base32 letters.
       array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
           1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
       ]), '') AS payload_digest,
       if(copy = 1, 'response', 'revisit') AS record_type,
       if(copy = 1, NULL, original) AS refers_to
FROM payloads
