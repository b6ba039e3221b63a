SELECT topic, hex(key) AS key_hex, "user", event, amount, ts, "partition", "offset", kafka_ts
FROM {{decoded_avro(avro_messages)}}
WHERE key IS NOT NULL AND (decodes OR value IS NULL)
QUALIFY value IS NOT NULL AND 1 = row_number() OVER (
    PARTITION BY topic, key ORDER BY kafka_ts DESC, "partition" DESC, "offset" DESC
)
