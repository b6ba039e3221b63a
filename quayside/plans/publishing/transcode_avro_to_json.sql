WITH decoded AS {{avro_events(avro_messages)}}
SELECT topic, "partition", "offset", hex(key) AS key_hex, json_text AS value,
       "user", event, amount, ts
FROM {{with_json(decoded)}}
UNION ALL BY NAME
SELECT topic, "partition", "offset", hex(key) AS key_hex
FROM avro_messages
WHERE value IS NULL AND key IS NOT NULL
