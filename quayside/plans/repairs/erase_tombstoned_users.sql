SELECT * FROM landed_events AS l
WHERE NOT EXISTS (
    FROM json_messages AS m
    WHERE m.value IS NULL AND m.key = encode(l."user") AND m.timestamp >= l.kafka_ts
)
