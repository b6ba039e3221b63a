SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts
FROM {{avro_events(avro_messages)}} AS m
WHERE NOT EXISTS (
    FROM batch_ranges AS r
    WHERE r.topic = m.topic AND r."partition" = m."partition"
      AND r.commit_ts IS NOT NULL AND r.end_offset > m."offset"
)
