WITH marked AS (
    SELECT "user", event, amount, ts,
           coalesce(ts - lag(ts) OVER (PARTITION BY "user" ORDER BY ts) > 1800000, true) AS starts
    FROM {{decoded_json(json_messages)}}
    WHERE "user" IS NOT NULL AND {{plausible(ts)}}
), numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY "user" ORDER BY ts) AS session FROM marked
)
SELECT "user", min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (event = 'purchase') AS purchases,
       coalesce(sum(amount) FILTER (event = 'purchase' AND isfinite(amount)), 0) AS revenue
FROM numbered
GROUP BY "user", session
