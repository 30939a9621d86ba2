SELECT category_id, (row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC,
           session_id))::INTEGER AS rank,
       session_id, user_id, click_count, step_length
FROM (SELECT click_category_id AS category_id, session_id, count(*) AS click_count FROM session_actions GROUP BY ALL)
JOIN sessions USING (session_id)
WHERE category_id IS NOT NULL
QUALIFY rank <= 10
