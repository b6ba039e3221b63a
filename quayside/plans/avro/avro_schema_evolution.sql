WITH events AS (
    SELECT *, texts[list_position(names, 'device')] AS device, strlen(device) AS device_size
    FROM {{decoded_json(json_messages)}}
), encoded AS (
    SELECT *, length({{avro_long_hex(user_size)}}) + 2 * user_size AS user_end
    FROM {{with_datum(events)}} WHERE datum_hex IS NOT NULL
)
SELECT topic, "partition", "offset", if(device IS NULL, 1, 2)::BIGINT AS schema_id,
       printf('%010X', schema_id) || datum_hex[:user_end]
           || coalesce({{avro_long_hex(device_size)}} || hex(device), '')
           || datum_hex[user_end + 1:] AS value_hex,
       "user", event, amount, ts, coalesce(device, 'unknown') AS device
FROM encoded
