SELECT topic, "partition", "offset", octet_length(value) AS value_bytes, trailing_bytes,
       "user" = '' AND event = '' AS blank
FROM {{avro_events(avro_messages)}}
WHERE trailing_bytes > 0 OR blank
