SELECT click_category_id AS category_id, list(DISTINCT user_id) AS users
FROM user_visit_action
WHERE click_category_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY category_id
