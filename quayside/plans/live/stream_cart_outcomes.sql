WITH activity AS (
    SELECT topic, "partition", "offset", "user", event, ts
    FROM {{decoded_json(json_messages)}}
    WHERE "user" IS NOT NULL AND {{plausible(ts)}}
)
SELECT cart.topic, cart."partition", cart."offset", cart."user", cart.ts AS cart_ts,
       min(purchase.ts) AS purchase_ts, min(purchase.ts) IS NULL AS abandoned
FROM (FROM activity WHERE event = 'add_to_cart') AS cart
LEFT JOIN (FROM activity WHERE event = 'purchase') AS purchase
  ON purchase."user" = cart."user" AND purchase.ts BETWEEN cart.ts AND cart.ts + 1800000
GROUP BY ALL
