WITH committed AS (
    SELECT topic, "partition", max(end_offset) FILTER (commit_ts IS NOT NULL) AS committed_offset
    FROM batch_ranges
    GROUP BY ALL
), joined AS (
    SELECT *, "offset" >= coalesce(committed_offset, "offset") AS waits
    FROM avro_messages FULL JOIN committed USING (topic, "partition")
)
SELECT topic, "partition", committed_offset, max("offset") + 1 AS log_end_offset,
       count(*) FILTER (waits) AS waiting,
       coalesce(sum(octet_length(value)) FILTER (waits), 0)::BIGINT AS waiting_bytes,
       min(timestamp) FILTER (waits) AS oldest_waiting_ts
FROM joined
GROUP BY ALL
