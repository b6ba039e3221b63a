WITH at_user AS (
    SELECT topic, timestamp, value, hex(value) AS rest, NULL AS fault FROM avro_messages
), at_event AS (
    SELECT *, fault AS user_fault FROM {{avro_string_read(at_user)}}
), judged AS (
    SELECT topic, timestamp,
           CASE WHEN value IS NULL THEN ['value', 'null_value']
                WHEN user_fault IS NOT NULL THEN ['user', user_fault]
                WHEN fault IS NOT NULL THEN ['event', fault]
                WHEN length(rest) < 16 THEN ['amount', 'cut_off']
                WHEN regexp_matches(rest[17:], '^([89A-F].){10}') THEN ['ts', 'overlong_integer']
                WHEN regexp_matches(rest[17:], '^([89A-F].)*$') THEN ['ts', 'cut_off'] END AS found
    FROM {{avro_string_read(at_event)}}
)
SELECT topic, {{day_of(timestamp)}} AS day, found[1] AS field, found[2] AS cause,
       count(*) AS messages, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM judged WHERE found IS NOT NULL GROUP BY ALL
