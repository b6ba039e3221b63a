-- Every message with the members of the JSON object that its value starts with, and the event.
WITH pieces AS (
    SELECT *, string_split(try(decode(value)), '}') AS pieces FROM $input
), objects AS (
    SELECT * EXCLUDE (pieces),
           CASE WHEN regexp_matches(pieces[1], '^[ \t\r\n]*\{') THEN
               [prefix
                FOR prefix IN [array_to_string(pieces[:n], '}') || '}' FOR n IN range(1, len(pieces))]
                IF json_valid(prefix)][1]
           END AS object
    FROM pieces
), members AS (
    SELECT *,
           list_reverse(json_keys(object)) AS names,
           list_reverse(json_type(object, '$.*')) AS types,
           list_reverse(json_extract_string(object, '$.*')) AS texts
    FROM objects
)
SELECT *,
       types[list_position(names, 'amount')] AS amount_type,
       texts[list_position(names, 'amount')] AS amount_text,
       types[list_position(names, 'ts')] AS ts_type,
       texts[list_position(names, 'user')] AS "user",
       texts[list_position(names, 'event')] AS event,
       CASE WHEN amount_type IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 OR amount_text IN ('NaN', 'Infinity', '-Infinity')
            THEN try_cast(amount_text AS DOUBLE) END AS amount,
       CASE WHEN ts_type IN ('BIGINT', 'UBIGINT')
            THEN try_cast(texts[list_position(names, 'ts')] AS BIGINT) END AS ts,
       timestamp AS kafka_ts
FROM members
