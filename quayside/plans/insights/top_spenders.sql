SELECT day, (row_number() OVER (PARTITION BY day ORDER BY cents DESC, "user"))::INTEGER AS place,
       "user", purchases, cents
FROM (
    SELECT day, "user", count(*) AS purchases, sum(round(amount * 100)::BIGINT)::BIGINT AS cents
    FROM {{user_activity(landed_events)}}
    WHERE event = 'purchase' AND abs(amount) <= 1e9
    GROUP BY ALL
)
QUALIFY place <= 10
