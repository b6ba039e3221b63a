-- The first copies with a user and a plausible time.
SELECT *, {{day_of_millis(ts)}} AS day
FROM {{first_copies($input)}}
WHERE "user" IS NOT NULL AND {{plausible(ts)}}
