SELECT {{day_of(kafka_ts)}} AS day, count(*) AS landed_rows,
       count(DISTINCT (topic, "partition", "offset")) AS messages,
       count(DISTINCT (topic, batch_id)) AS batches,
       min(kafka_ts) AS first_kafka_ts, max(kafka_ts) AS last_kafka_ts,
       greatest(count(*) // 5000000, 1) AS files
FROM landed_events
GROUP BY ALL
