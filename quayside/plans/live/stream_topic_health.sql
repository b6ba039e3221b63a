SELECT *, malformed / messages AS error_rate, messages >= 10 AND 10 * malformed > messages AS alert
FROM (
    SELECT topic, epoch_us(kafka_ts) // 3600000000 * 3600000 AS hour_start, count(*) AS messages,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
           count(*) FILTER (value IS NULL) AS null_values,
           count(value) FILTER (NOT decodes) AS malformed
    FROM {{decoded_avro(avro_messages)}}
    GROUP BY ALL
)
