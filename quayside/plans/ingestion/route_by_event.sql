SELECT "user", event, amount, ts, topic, "partition", "offset", kafka_ts,
       if(event IN ('click', 'view', 'purchase', 'add_to_cart', 'login'), event, 'other') AS route
FROM {{avro_events(avro_messages)}}
