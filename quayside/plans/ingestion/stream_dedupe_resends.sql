SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts
FROM {{avro_events(avro_messages)}}
WINDOW copies AS (PARTITION BY topic, key, value ORDER BY kafka_ts, "partition", "offset")
QUALIFY coalesce(epoch_us(kafka_ts) - lag(epoch_us(kafka_ts)) OVER copies > 600000000, true)
