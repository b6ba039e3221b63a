WITH landed AS (
    SELECT topic, "partition", "offset", copies, struct_pack("user", event, amount, ts) AS stored
    FROM {{first_copies(landed_events)}}
), retained AS (
    SELECT topic, "partition", "offset", struct_pack("user", event, amount, ts) AS sent
    FROM {{decoded_json(json_messages)}}
), states AS (
    SELECT topic, "partition", copies,
           CASE WHEN sent IS NULL THEN 'expired'
                WHEN sent IS NOT DISTINCT FROM stored THEN 'matched'
                WHEN copies > 0 THEN 'differing'
                WHEN "offset" < max("offset") FILTER (copies > 0)
                                OVER (PARTITION BY topic, "partition") THEN 'lost'
                ELSE 'pending' END AS state
    FROM landed FULL JOIN retained USING (topic, "partition", "offset")
)
SELECT topic, "partition",
       count(*) FILTER (state = 'matched') AS matched,
       count(*) FILTER (state = 'differing') AS differing,
       count(*) FILTER (state = 'lost') AS lost,
       count(*) FILTER (state = 'pending') AS pending,
       count(*) FILTER (state = 'expired') AS expired,
       coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
FROM states
GROUP BY ALL
