SELECT topic, "partition", "offset", kafka_ts,
       CASE WHEN value IS NULL THEN 'null_value'
            WHEN object IS NULL
                 OR (amount IS NULL AND amount_type <> 'NULL')
                 OR (ts IS NULL AND ts_type <> 'NULL') THEN 'malformed'
            WHEN "user" IS NULL THEN 'no_user'
       END AS reason,
       hex(value) AS value_hex
FROM {{decoded_json(json_messages)}}
WHERE reason IS NOT NULL
