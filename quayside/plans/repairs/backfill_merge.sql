WITH old AS (
    SELECT topic, "partition", "offset", struct_pack("user", event, amount, ts, kafka_ts) AS stored
    FROM {{first_copies(landed_events)}}
), new AS (
    SELECT topic, "partition", "offset", struct_pack("user", event, amount, ts, kafka_ts) AS sent
    FROM {{decoded_json(json_messages)}}
), merged AS (
    SELECT *, coalesce(sent, stored) AS final
    FROM old FULL JOIN new USING (topic, "partition", "offset")
)
SELECT final."user", final.event, final.amount, final.ts, topic, "partition", "offset",
       final.kafka_ts,
       CASE WHEN stored IS NULL THEN 'inserted'
            WHEN final IS DISTINCT FROM stored THEN 'updated'
            ELSE 'kept' END AS action
FROM merged
