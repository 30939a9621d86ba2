SELECT date, count(*) AS actions,
       count(*) - count(DISTINCT (user_id, session_id, page_id, action_time, search_keyword, click_category_id,
                                  click_product_id, order_category_ids, order_product_ids, pay_category_ids,
                                  pay_product_ids)) AS repeats,
       count(*) FILTER (session_id IS NULL) AS no_session,
       count(*) FILTER (user_id IS NULL) AS no_user,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info WHERE user_id IS NOT NULL)) AS unknown_user,
       count(*) FILTER (t IS NULL) AS bad_time,
       count(*) FILTER (t::DATE::VARCHAR <> date) AS other_day,
       count(*) FILTER (NOT (is_search OR is_click OR is_order OR is_payment)) AS no_kind,
       count(*) FILTER (is_search::INT + is_click::INT + is_order::INT + is_payment::INT > 1) AS several_kinds,
       count(*) FILTER (session_id IN (SELECT session_id FROM user_visit_action
                                       GROUP BY session_id HAVING count(DISTINCT user_id) > 1)) AS shared_session
FROM dated_actions
GROUP BY date
