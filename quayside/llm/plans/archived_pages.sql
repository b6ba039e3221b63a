WITH hashed AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
           max(page_id) OVER (PARTITION BY payload) AS last_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       if(page_id IS DISTINCT FROM last_id, 'revisit', 'response') AS record_type,
       if(page_id IS DISTINCT FROM last_id, last_id, NULL) AS refers_to
FROM hashed
