-- The messages that hold an Avro datum, with its event.
SELECT * FROM {{decoded_avro($input)}} WHERE decodes
