SELECT topic, {{day_of(ingest_ts)}} AS day, count(*) AS landed_rows,
       count(*) - count("user") AS null_users,
       count(*) - count(event) AS null_events,
       count(*) - count(amount) AS null_amounts,
       count(*) - count(ts) AS null_ts,
       count(*) FILTER ("user" IS NULL AND event IS NULL AND amount IS NULL AND ts IS NULL)
           AS empty_rows,
       count(DISTINCT event) AS labels,
       max(length("user")) AS max_user_length,
       count(*) FILTER (NOT isfinite(amount)) AS nonfinite_amounts,
       min(amount) FILTER (isfinite(amount)) AS min_amount,
       max(amount) FILTER (isfinite(amount)) AS max_amount,
       avg(amount) FILTER (isfinite(amount)) AS mean_amount
FROM landed_events
GROUP BY ALL
