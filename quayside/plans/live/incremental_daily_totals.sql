SELECT {{day_of_millis(ts)}} AS day, event, count(*) AS events, count(DISTINCT "user") AS users,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount_sum
FROM {{first_copies(landed_events)}}
WHERE {{plausible(ts)}}
GROUP BY ALL
