WITH RECURSIVE held AS (
    SELECT DISTINCT topic, "partition", "offset", batch_id FROM landed_events
), links AS (
    SELECT DISTINCT topic, a.batch_id AS folder, b.batch_id AS other
    FROM held AS a JOIN held AS b USING (topic, "partition", "offset")
), reached AS (
    FROM links
    UNION
    SELECT r.topic, r.folder, l.other
    FROM reached AS r JOIN links AS l ON l.topic = r.topic AND l.folder = r.other
)
SELECT topic, folder AS batch_id, min(other) AS group_id, count(*) AS group_folders
FROM reached
GROUP BY ALL
