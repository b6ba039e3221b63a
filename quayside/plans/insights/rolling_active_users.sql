WITH active AS (
    SELECT DISTINCT "user", day, min(day) OVER (PARTITION BY "user") AS first_day
    FROM {{user_activity(landed_events)}}
)
SELECT d.day,
       count(DISTINCT "user") FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT "user") FILTER (a.day > d.day - 7) AS users_7d,
       count(DISTINCT "user") AS users_28d,
       count(DISTINCT "user") FILTER (first_day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM active) AS d
JOIN active AS a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL
