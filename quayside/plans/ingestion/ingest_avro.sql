-- The input is one file, and so one micro-batch.
SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts, 0::BIGINT AS batch_id
FROM {{avro_events(avro_messages)}}
