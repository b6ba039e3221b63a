SELECT topic, batch_id, count(*) AS landed_rows, count("user") AS records,
       count(DISTINCT ("partition", "offset")) AS messages, count(DISTINCT ingest_ts) AS writes,
       min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts
FROM landed_events
GROUP BY ALL
