WITH decoded AS {{decoded_json(json_messages)}}
SELECT topic, count(*) AS messages, sum(octet_length(value))::BIGINT AS json_bytes,
       sum(length(datum_hex) // 2)::BIGINT AS avro_bytes,
       max(length(datum_hex) // 2) AS max_avro_bytes,
       1 - avro_bytes / json_bytes AS saving
FROM {{with_datum(decoded)}}
WHERE datum_hex IS NOT NULL
GROUP BY topic
