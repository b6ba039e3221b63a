SELECT topic, "partition", "offset", kafka_ts,
       if(value IS NULL, 'null_value', 'malformed') AS reason, hex(value) AS value_hex
FROM {{decoded_avro(avro_messages)}}
WHERE NOT decodes
