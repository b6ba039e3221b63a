SELECT topic, "partition", "offset" + 1 AS first_missing,
       lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS last_missing,
       last_missing - "offset" AS missing
FROM landed_events
QUALIFY missing > 0
