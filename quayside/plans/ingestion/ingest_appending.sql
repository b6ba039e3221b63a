-- Each input is one file, and so one micro-batch.
SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts, 0::BIGINT AS batch_id,
       1 AS run
FROM {{decoded_json(json_messages)}}
UNION ALL
SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts, 0, 2
FROM {{avro_events(avro_messages)}}
