WITH tidied AS (
    SELECT *,
           lower(trim("user", ' ' || chr(9) || chr(10) || chr(13))) AS tidy_user,
           lower(trim(event, ' ' || chr(9) || chr(10) || chr(13))) AS tidy_event,
           [millis FOR millis IN [ts::HUGEINT, ts::HUGEINT * 1000, ts // 1000, ts // 1000000]
            IF millis * 1000 - epoch_us(kafka_ts) BETWEEN -604800000000 AND 60000000][1] AS tidy_ts
    FROM landed_events
), repaired AS (
    SELECT *,
           if(regexp_full_match(tidy_user, 'u_[a-z0-9]{6}'), tidy_user, "user") AS new_user,
           if(tidy_event IN ('click', 'view', 'purchase', 'add_to_cart', 'login'), tidy_event, event)
               AS new_event,
           coalesce(tidy_ts::BIGINT, ts) AS new_ts
    FROM tidied
)
SELECT new_user AS "user", new_event AS event, amount, new_ts AS ts,
       topic, "partition", "offset", kafka_ts, ingest_ts, batch_id,
       new_user IS DISTINCT FROM repaired."user" AS user_repaired,
       new_event IS DISTINCT FROM repaired.event AS event_repaired,
       new_ts IS DISTINCT FROM repaired.ts AS ts_repaired
FROM repaired
