WITH trailing_by AS (
    SELECT topic, max(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") - ts AS lateness
    FROM {{decoded_json(json_messages)}}
    WHERE {{plausible(ts)}}
)
SELECT topic, allowance_ms, count(*) AS messages, count(*) FILTER (lateness > allowance_ms) AS late,
       late / messages AS late_share, max(lateness) AS max_lateness_ms
FROM (
    SELECT *, unnest([0, 1000, 60000, 600000, 3600000, 86400000])::BIGINT AS allowance_ms
    FROM trailing_by
)
GROUP BY topic, allowance_ms
