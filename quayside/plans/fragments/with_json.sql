-- Every row with its event as compact JSON, with numbers spelled as Spark spells them.
SELECT *,
       '{"user":' || coalesce(to_json("user")::VARCHAR, 'null')
       || ',"event":' || coalesce(to_json(event)::VARCHAR, 'null')
       || ',"amount":' || CASE
           WHEN amount IS NULL THEN 'null'
           WHEN isnan(amount) THEN '"NaN"'
           WHEN isinf(amount) THEN if(amount > 0, '"Infinity"', '"-Infinity"')
           WHEN amount = 0 OR (abs(amount) >= 1e-3 AND abs(amount) < 1e7) THEN amount::VARCHAR
           ELSE regexp_replace(
               [text FOR text IN [printf('%.' || digits || 'E', amount) FOR digits IN range(1, 17)]
                IF try_cast(text AS DOUBLE) = amount][1],
               'E\+?(-?)0*', 'E\1'
           )
       END
       || ',"ts":' || coalesce(ts::VARCHAR, 'null') || '}' AS json_text
FROM $input
