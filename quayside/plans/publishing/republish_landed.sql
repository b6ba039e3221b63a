WITH history AS {{first_copies(landed_events)}}
SELECT topic, "partition", "offset", hex("user") AS key_hex, datum_hex AS value_hex, kafka_ts
FROM {{with_datum(history)}}
WHERE datum_hex IS NOT NULL
