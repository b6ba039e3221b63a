-- Follows the chain move by move until hardly any chance is left to pass on.
WITH RECURSIVE moves AS (
    SELECT event,
           if(lead(ts) OVER timeline - ts <= 1800000, lead(event) OVER timeline, 'exit') AS target
    FROM {{user_activity(landed_events)}}
    WHERE event IN ('click', 'view', 'purchase', 'add_to_cart', 'login')
    WINDOW timeline AS (PARTITION BY "user" ORDER BY ts, topic, "partition", "offset")
    QUALIFY event <> 'purchase'
), labels AS MATERIALIZED (
    SELECT event, count(*) AS moves FROM moves GROUP BY ALL
), shares AS MATERIALIZED (
    SELECT event AS origin, target, count(*) / sum(count(*)) OVER (PARTITION BY event) AS share
    FROM moves
    GROUP BY event, target
), walks AS (
    SELECT event, blocked, event AS position, 1::DOUBLE AS chance
    FROM labels JOIN (SELECT event AS blocked FROM labels UNION SELECT 'none') ON blocked <> event
    UNION ALL
    SELECT event, blocked, target, sum(chance * share)
    FROM walks JOIN shares ON origin = position
    WHERE target <> blocked AND chance > 1e-18
    GROUP BY ALL
)
SELECT event, blocked, labels.moves,
       coalesce(sum(chance) FILTER (position = 'purchase'), 0) AS probability
FROM walks JOIN labels USING (event)
GROUP BY ALL
