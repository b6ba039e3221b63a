-- Every row with its event as an Avro datum in hex, or null if a field is null.
SELECT *,
       CASE WHEN ts IS NOT NULL AND amount IS NOT NULL THEN
           {{avro_long_hex(user_size)}} || hex("user") || {{avro_long_hex(event_size)}} || hex(event)
           || {{avro_double_hex(amount)}}
           || {{avro_long_hex(ts)}}
       END AS datum_hex
FROM (
    SELECT *, strlen("user") AS user_size, strlen(event) AS event_size
    FROM $input
)
