WITH resends AS (
    SELECT topic, epoch_us(timestamp) // 1000 - epoch_us(min(timestamp) OVER copies) // 1000 AS delay
    FROM avro_messages
    WHERE value IS NOT NULL
    WINDOW copies AS (PARTITION BY topic, key, value ORDER BY timestamp, "partition", "offset")
    QUALIFY row_number() OVER copies > 1
)
SELECT topic, memory_ms::BIGINT AS memory_ms, count(*) AS resends,
       count(*) FILTER (delay > memory_ms) AS missed,
       count(*) FILTER (delay > memory_ms) / count(*) AS missed_share, max(delay) AS max_delay_ms
FROM (SELECT *, unnest([0, 1000, 60000, 600000, 3600000, 86400000]) AS memory_ms FROM resends)
GROUP BY ALL
