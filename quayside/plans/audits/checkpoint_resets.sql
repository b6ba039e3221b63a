WITH marked AS (
    SELECT *, coalesce(batch_id < lag(batch_id) OVER in_order, true) AS starts
    FROM (SELECT DISTINCT topic, ingest_ts, batch_id FROM landed_events)
    WINDOW in_order AS (PARTITION BY topic ORDER BY ingest_ts, batch_id)
), writes AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY topic ORDER BY ingest_ts, batch_id) AS run
    FROM marked
), held AS (
    SELECT *, min(run) OVER (PARTITION BY topic, "partition", "offset") AS first_run
    FROM landed_events JOIN writes USING (topic, ingest_ts, batch_id)
)
SELECT topic, run, min(ingest_ts) AS first_ingest_ts, max(ingest_ts) AS last_ingest_ts,
       count(DISTINCT (ingest_ts, batch_id)) AS writes,
       count(DISTINCT (ingest_ts, batch_id)) - count(DISTINCT batch_id) AS replays,
       max(batch_id) - min(batch_id) + 1 - count(DISTINCT batch_id) AS absent_batches,
       count(DISTINCT ("partition", "offset")) AS messages,
       count(DISTINCT ("partition", "offset")) FILTER (first_run < run) AS reread
FROM held
GROUP BY ALL
