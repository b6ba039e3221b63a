SELECT ts // 3600000 * 3600000 AS hour_start, event,
       count(*) AS events, count(DISTINCT "user") AS users,
       coalesce(sum(amount) FILTER (isfinite(amount)), 0) AS amount_sum
FROM {{decoded_json(json_messages)}}
WHERE {{plausible(ts)}}
GROUP BY ALL
