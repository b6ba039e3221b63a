WITH days AS (
    SELECT day,
           min(ts) FILTER (event = 'view') AS viewed,
           list(ts) FILTER (event = 'click') AS clicks,
           list(ts) FILTER (event = 'add_to_cart') AS carts,
           list(ts) FILTER (event = 'purchase') AS purchases
    FROM {{user_activity(landed_events)}}
    GROUP BY "user", day
), second_step AS (
    SELECT *, list_min([t FOR t IN clicks IF t > viewed]) AS clicked FROM days
), third_step AS (
    SELECT *, list_min([t FOR t IN carts IF t > clicked]) AS carted FROM second_step
)
SELECT day, count(*) AS viewed, count(clicked) AS clicked, count(carted) AS carted,
       count(*) FILTER (list_max(purchases) > carted) AS purchased
FROM third_step
WHERE third_step.viewed IS NOT NULL
GROUP BY day
