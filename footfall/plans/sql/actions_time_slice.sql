SELECT date, user_id, session_id, page_id, t::VARCHAR AS action_time, search_keyword, click_category_id,
       click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids,
       date_diff('second', TIMESTAMP '2024-01-18 09:30:00', t) AS offset_seconds
FROM timed_actions
WHERE t > TIMESTAMP '2024-01-18 09:30:00' AND t < TIMESTAMP '2024-01-19 10:15:00'
