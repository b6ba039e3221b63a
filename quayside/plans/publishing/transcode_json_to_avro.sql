WITH decoded AS {{decoded_json(json_messages)}}
SELECT topic, "partition", "offset", hex(key) AS key_hex, datum_hex AS value_hex
FROM {{with_datum(decoded)}}
WHERE datum_hex IS NOT NULL OR (value IS NULL AND key IS NOT NULL)
