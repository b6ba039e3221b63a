SELECT "user", count(*) AS events,
       count(*) FILTER (event = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (event = 'purchase' AND isfinite(amount)), 0) AS revenue,
       min(ts) AS first_ts, max(ts) AS last_ts,
       last(event ORDER BY ts, topic, "partition", "offset") AS last_event
FROM {{decoded_json(json_messages)}}
WHERE "user" IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
