WITH batches AS (
    SELECT topic, batch_id, min(planned_ts) AS planned, count(commit_ts) = count(*) AS committed,
           sum(greatest(end_offset - start_offset, 0)) AS offsets,
           epoch_us(max(commit_ts)) // 1000 - epoch_us(min(planned_ts)) // 1000 AS took
    FROM batch_ranges
    GROUP BY ALL
), days AS (
    SELECT topic, {{day_of(planned)}} AS day, count(*) AS batches,
           count(*) FILTER (NOT committed) AS uncommitted,
           sum(if(committed, offsets, 0))::BIGINT AS committed_offsets,
           sum(if(committed, took, 0))::BIGINT AS busy_ms,
           max(took) FILTER (committed) AS slowest_ms
    FROM batches
    GROUP BY ALL
)
SELECT *, committed_offsets / nullif(busy_ms, 0) * 1000 AS offsets_per_second FROM days
