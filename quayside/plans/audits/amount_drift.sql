WITH amounts AS (
    FROM (
        SELECT event, amount, true AS is_old FROM {{first_copies(landed_events)}}
        UNION ALL
        SELECT event, amount, false FROM {{avro_events(avro_messages)}}
    )
    WHERE isfinite(amount) AND event IN ('click', 'view', 'purchase', 'add_to_cart', 'login')
), gaps AS (
    SELECT *,
           count(*) FILTER (is_old) OVER below / count(*) FILTER (is_old) OVER whole
           - count(*) FILTER (NOT is_old) OVER below / count(*) FILTER (NOT is_old) OVER whole AS gap
    FROM amounts
    WINDOW whole AS (PARTITION BY event), below AS (PARTITION BY event ORDER BY amount)
)
SELECT event, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
       avg(amount) FILTER (is_old) AS old_mean, avg(amount) FILTER (NOT is_old) AS new_mean,
       max(abs(gap)) AS distance
FROM gaps
GROUP BY ALL
HAVING old_count > 0 AND new_count > 0
