SELECT 'events' AS topic, NULL::VARCHAR AS key, json_text AS value, "user", event, amount, ts
FROM {{with_json(outbox_events)}}
