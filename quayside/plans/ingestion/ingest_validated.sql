SELECT topic, "partition", "offset",
       coalesce(regexp_full_match("user", 'u_[a-z0-9]{6}'), false) AS user_ok,
       coalesce(event IN ('click', 'view', 'purchase', 'add_to_cart', 'login'), false) AS event_ok,
       coalesce(isfinite(amount) AND amount >= 0 AND printf('%.2f', amount)::DOUBLE = amount, false)
           AS amount_ok,
       coalesce(ts::HUGEINT * 1000 - epoch_us(kafka_ts) BETWEEN -604800000000 AND 60000000, false)
           AS ts_ok,
       user_ok AND event_ok AND amount_ok AND ts_ok AS valid
FROM {{decoded_json(json_messages)}}
