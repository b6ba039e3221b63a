SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000 AS silent_ms
FROM (
    SELECT topic, timestamp AS silent_from,
           lead(timestamp) OVER (PARTITION BY topic ORDER BY timestamp) AS silent_until
    FROM json_messages
)
WHERE epoch_us(silent_until) - epoch_us(silent_from) > 1800000000
