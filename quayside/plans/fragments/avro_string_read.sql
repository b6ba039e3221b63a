-- The first fault of the string that the hex digits in `rest` start with, and the digits after it.
SELECT * EXCLUDE (rest, prefix, size, fault),
       CASE WHEN regexp_matches(rest, '^([89A-F].){10}') THEN 'overlong_integer'
            WHEN size < 0 THEN 'negative_length'
            WHEN prefix IS NULL OR size > (length(rest) - length(prefix)) // 2 THEN 'cut_off'
            WHEN try(decode(unhex(rest[length(prefix) + 1:length(prefix) + 2 * size]))) IS NULL
                THEN 'invalid_utf8' END AS fault,
       CASE WHEN size BETWEEN 0 AND length(rest) THEN rest[length(prefix) + 2 * size + 1:] END AS rest
FROM (SELECT *, {{avro_long_value(prefix)}} AS size
      FROM (SELECT *, {{avro_long_prefix(rest)}} AS prefix FROM $input))
