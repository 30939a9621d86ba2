SELECT date, user_id, session_id, page_id, t::VARCHAR AS action_time, search_keyword, click_category_id,
       click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids,
       rank() OVER (PARTITION BY session_id ORDER BY s) AS step_rank,
       s - min(s) OVER (PARTITION BY session_id) AS offset_seconds
FROM selected_actions
WHERE task_id = 3
