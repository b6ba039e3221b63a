WITH totals AS (
    SELECT topic, "partition", count(*) AS messages, count(*) - count(key) AS unkeyed,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
    FROM json_messages
    GROUP BY ALL
), top_keys AS (
    FROM (
        SELECT topic, "partition", hex(key) AS top_key_hex, count(*) AS uses
        FROM json_messages WHERE key IS NOT NULL GROUP BY ALL
    )
    QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY uses DESC, top_key_hex) = 1
)
SELECT totals.*, messages / avg(messages) OVER (PARTITION BY topic) AS skew,
       top_key_hex, coalesce(uses, 0) AS top_key_messages
FROM totals LEFT JOIN top_keys USING (topic, "partition")
