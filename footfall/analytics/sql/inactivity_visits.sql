WITH marked AS (
    SELECT *, coalesce(s - lag(s) OVER (PARTITION BY user_id ORDER BY s) > 1800, true) AS opens FROM user_actions
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY s) AS visit_no FROM marked
)
SELECT user_id, visit_no, min(t)::VARCHAR AS start_time, max(t)::VARCHAR AS end_time, count(*) AS actions,
       count(DISTINCT session_id) AS session_ids
FROM numbered
GROUP BY user_id, visit_no
