-- Each landed message once, as it was first written.
SELECT *, count(*) OVER message AS copies
FROM $input
WINDOW message AS (PARTITION BY topic, "partition", "offset")
QUALIFY row_number() OVER (message ORDER BY ingest_ts, batch_id) = 1
