WITH judged AS (
    SELECT *, coalesce(octet_length(value), 0) AS size,
           key IS NULL OR (value IS NOT NULL AND "offset" = max("offset") OVER same_key) AS kept
    FROM json_messages
    WINDOW same_key AS (PARTITION BY topic, "partition", key)
)
SELECT topic, "partition", count(*) AS messages, count(*) - count(key) AS unkeyed,
       sum(size)::BIGINT AS value_bytes, count(*) FILTER (kept) AS kept_messages,
       sum(if(kept, size, 0))::BIGINT AS kept_bytes
FROM judged
GROUP BY ALL
