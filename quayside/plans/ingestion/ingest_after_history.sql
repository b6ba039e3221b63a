SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts
FROM {{decoded_json(json_messages)}}
LEFT JOIN (
    SELECT topic, "partition", max("offset") AS last_landed FROM landed_events GROUP BY ALL
) USING (topic, "partition")
WHERE last_landed IS NULL OR "offset" > last_landed
