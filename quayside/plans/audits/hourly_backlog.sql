WITH changes AS (
    SELECT topic, epoch_us(unnest([kafka_ts, ingest_ts])) AS instant, unnest([1, -1]) AS change
    FROM {{first_copies(landed_events)}}
), with_hour_starts AS (
    FROM changes
    UNION ALL
    SELECT DISTINCT topic, instant // 3600000000 * 3600000000, 0 FROM changes
), running AS (
    SELECT *, sum(change) OVER (PARTITION BY topic ORDER BY instant)::BIGINT AS backlog
    FROM with_hour_starts
)
SELECT topic, instant // 3600000000 * 3600000 AS hour_start,
       count(*) FILTER (change = 1) AS arrived, count(*) FILTER (change = -1) AS landed,
       arg_max(backlog, instant) AS end_backlog, max(backlog) AS peak_backlog
FROM running
GROUP BY ALL
