SELECT "user", event, amount, ts,
       count(*) FILTER (is_json) AS json_copies,
       count(*) FILTER (NOT is_json) AS avro_copies,
       min(kafka_ts) AS first_kafka_ts
FROM (
    SELECT "user", event, amount, ts, kafka_ts, true AS is_json FROM {{decoded_json(json_messages)}}
    UNION ALL
    SELECT "user", event, amount, ts, kafka_ts, false FROM {{avro_events(avro_messages)}}
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
