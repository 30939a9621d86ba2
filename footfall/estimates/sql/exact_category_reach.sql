SELECT click_category_id AS category_id, count(*) AS clicks, count(DISTINCT user_id) AS users,
       count(DISTINCT session_id) AS sessions
FROM user_visit_action
WHERE click_category_id IS NOT NULL
GROUP BY category_id
