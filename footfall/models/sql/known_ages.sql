SELECT user_id, min(age) FILTER (age BETWEEN 1 AND 119) AS known_age
FROM user_visit_action LEFT JOIN user_info USING (user_id)
WHERE click_category_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY user_id
