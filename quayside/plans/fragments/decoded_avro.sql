-- Every message with the event in its Avro datum; `decodes` is false where there is none.
WITH user_length AS (
    SELECT *, hex(value) AS at_user, {{avro_long_prefix(at_user)}} AS user_prefix FROM $input
), user_text AS (
    SELECT *, {{avro_long_value(user_prefix)}} AS user_bytes,
           CASE WHEN user_bytes BETWEEN 0 AND octet_length(value)
                THEN length(user_prefix) + 2 * user_bytes END AS user_end
    FROM user_length
), event_length AS (
    SELECT *, at_user[user_end + 1:] AS at_event, {{avro_long_prefix(at_event)}} AS event_prefix
    FROM user_text
), event_text AS (
    SELECT *, {{avro_long_value(event_prefix)}} AS event_bytes,
           CASE WHEN event_bytes BETWEEN 0 AND octet_length(value)
                THEN length(event_prefix) + 2 * event_bytes END AS event_end
    FROM event_length
), numbers AS (
    SELECT *, at_event[event_end + 1:event_end + 16] AS amount_hex,
           at_event[event_end + 17:] AS at_ts, {{avro_long_prefix(at_ts)}} AS ts_hex,
           try(decode(unhex(at_user[length(user_prefix) + 1:user_end]))) AS user_text,
           try(decode(unhex(at_event[length(event_prefix) + 1:event_end]))) AS event_text
    FROM event_text
)
SELECT key, value, topic, "partition", "offset", timestamp, timestamp AS kafka_ts,
       user_text IS NOT NULL AND event_text IS NOT NULL AND ts_hex IS NOT NULL AS decodes,
       user_text AS "user",
       event_text AS event,
       try(unhex(array_to_string([amount_hex[i:i + 1] FOR i IN range(15, 0, -2)], ''))::BIT::DOUBLE)
           AS amount,
       {{avro_long_value(ts_hex)}} AS ts,
       (length(at_ts) - length(ts_hex)) // 2 AS trailing_bytes
FROM numbers
