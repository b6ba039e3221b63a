WITH as_json AS {{decoded_json(mixed_messages)}},
others AS (
    SELECT key, value, topic, "partition", "offset", timestamp FROM as_json WHERE object IS NULL
),
as_avro AS (SELECT *, decodes AND trailing_bytes = 0 AS exact FROM {{decoded_avro(others)}})
SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts, 'json' AS format
FROM as_json WHERE object IS NOT NULL
UNION ALL
SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts, 'avro'
FROM as_avro WHERE exact
UNION ALL
SELECT NULL, NULL, NULL, NULL, topic, "partition", "offset", kafka_ts, 'unknown'
FROM as_avro WHERE NOT exact
