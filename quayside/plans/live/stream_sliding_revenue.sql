SELECT window_start, count(*) AS purchases, sum(amount) AS revenue, max(amount) AS max_amount
FROM (
    SELECT (ts // 900000 - unnest(range(4))) * 900000 AS window_start, amount
    FROM {{avro_events(avro_messages)}}
    WHERE event = 'purchase' AND isfinite(amount) AND {{plausible(ts)}}
)
GROUP BY ALL
