WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', t)::DATE AS week,
           date_trunc('week', min(t) OVER (PARTITION BY user_id))::DATE AS cohort
    FROM user_actions
),
cohorts AS (
    SELECT cohort, count(DISTINCT user_id) AS cohort_users FROM weeks GROUP BY cohort
)
SELECT cohort::VARCHAR AS cohort_week, ((week - cohort) // 7)::INTEGER AS week_offset, count(*) AS active_users,
       cohort_users, count(*) / cohort_users AS retention
FROM weeks JOIN cohorts USING (cohort)
GROUP BY cohort, week, cohort_users
