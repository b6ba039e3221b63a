SELECT topic, hex(key) AS key_hex, count(*) AS messages, count(DISTINCT "partition") AS partitions,
       count(*) FILTER (encode("user") <> key) AS mismatched
FROM {{decoded_json(json_messages)}}
WHERE key IS NOT NULL
GROUP BY ALL
HAVING partitions > 1 OR mismatched > 0
