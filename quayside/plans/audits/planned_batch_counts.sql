WITH ranges AS (
    SELECT r.*, count(m."offset") AS messages, count(*) FILTER (m.decodes) AS records
    FROM batch_ranges AS r
    LEFT JOIN {{decoded_avro(avro_messages)}} AS m
      ON m.topic = r.topic AND m."partition" = r."partition"
     AND m."offset" >= r.start_offset AND m."offset" < r.end_offset
    GROUP BY ALL
)
SELECT topic, batch_id, sum(greatest(end_offset - start_offset, 0))::BIGINT AS planned,
       sum(messages)::BIGINT AS messages, sum(records)::BIGINT AS records,
       bool_and(commit_ts IS NOT NULL) AS committed
FROM ranges
GROUP BY ALL
