SELECT "user", ts // 3600000 * 3600000 AS hour_start, min(ts) AS first_ts, max(load) AS peak_load
FROM (
    SELECT "user", ts,
           count(*) OVER (PARTITION BY "user" ORDER BY ts RANGE 59999 PRECEDING) AS load
    FROM {{avro_events(avro_messages)}}
    WHERE {{plausible(ts)}}
)
WHERE load >= 20
GROUP BY ALL
