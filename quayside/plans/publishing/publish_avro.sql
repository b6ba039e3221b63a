SELECT 'events' AS topic, hex("user") AS key_hex, datum_hex AS value_hex
FROM {{with_datum(outbox_events)}}
WHERE datum_hex IS NOT NULL
