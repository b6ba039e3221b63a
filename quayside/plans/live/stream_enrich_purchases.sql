WITH history AS (
    SELECT "user", count(*) AS events, count(*) FILTER (event = 'purchase') AS purchases,
           avg(amount) FILTER (event = 'purchase' AND isfinite(amount)) AS mean_amount
    FROM {{first_copies(landed_events)}}
    GROUP BY ALL
)
SELECT topic, "partition", "offset", "user", amount,
       coalesce(events, 0) AS history_events,
       coalesce(purchases, 0) AS history_purchases,
       mean_amount AS history_mean_amount
FROM {{avro_events(avro_messages)}}
LEFT JOIN history USING ("user")
WHERE event = 'purchase'
