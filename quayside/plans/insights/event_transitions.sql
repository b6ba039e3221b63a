WITH pairs AS (
    SELECT event, lead(event) OVER timeline AS next_event, lead(ts) OVER timeline - ts AS gap
    FROM {{user_activity(landed_events)}}
    WHERE event IS NOT NULL
    WINDOW timeline AS (PARTITION BY "user" ORDER BY ts, topic, "partition", "offset")
)
SELECT event, next_event, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY event) AS share, avg(gap) AS mean_gap_ms
FROM pairs
WHERE gap <= 1800000
GROUP BY event, next_event
