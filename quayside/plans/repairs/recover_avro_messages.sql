WITH inexact AS (
    SELECT key, value, topic, "partition", "offset", timestamp
    FROM {{decoded_avro(avro_messages)}}
    WHERE NOT (decodes AND trailing_bytes = 0)
), unframed AS (
    SELECT * REPLACE (value[6:] AS value, value[2:5] AS key) FROM inexact WHERE hex(value[:1]) = '00'
)
SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts,
       'json' AS method, NULL::BIGINT AS schema_id
FROM {{decoded_json(inexact)}}
WHERE "user" IS NOT NULL AND event IS NOT NULL AND amount IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts,
       'framed', ('0x' || hex(key))::BIGINT
FROM {{avro_events(unframed)}}
WHERE trailing_bytes = 0
