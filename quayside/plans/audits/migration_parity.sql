WITH sent AS (
    FROM (
        SELECT 'json' AS format, topic, kafka_ts, "user", event, amount, ts
        FROM {{decoded_json(json_messages)}}
        UNION ALL
        SELECT 'avro', topic, kafka_ts, "user", event, amount, ts
        FROM {{avro_events(avro_messages)}}
    )
    WHERE COLUMNS(*) IS NOT NULL
), compared AS (
    SELECT a.*, (
        SELECT bool_or(b.amount = a.amount) FROM sent AS b
        WHERE b.format <> a.format AND b."user" = a."user" AND b.event = a.event AND b.ts = a.ts
    ) AS same_amount
    FROM sent AS a
)
SELECT format, topic, {{day_of(kafka_ts)}} AS day, count(*) AS messages,
       count(*) FILTER (same_amount) AS matched,
       count(*) FILTER (NOT same_amount) AS changed,
       count(*) FILTER (same_amount IS NULL) AS alone
FROM compared
GROUP BY ALL
