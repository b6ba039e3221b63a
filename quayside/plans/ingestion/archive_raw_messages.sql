SELECT topic, "partition", "offset", hex(key) AS key_hex, hex(value) AS value_hex,
       timestamp AS kafka_ts, timestampType AS timestamp_type, {{day_of(timestamp)}} AS day
FROM mixed_messages
