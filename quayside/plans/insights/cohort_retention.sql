WITH weeks AS (
    SELECT DISTINCT "user", date_trunc('week', day)::DATE AS week FROM {{user_activity(landed_events)}}
), cohorts AS (
    SELECT "user", min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_users
    FROM weeks
    GROUP BY "user"
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING ("user")
GROUP BY cohort_week, week, cohort_users
