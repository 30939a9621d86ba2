SELECT t::DATE::VARCHAR AS day, city, count(*) AS actions, count(*) FILTER (is_search) AS searches,
       count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_order) AS orders,
       count(*) FILTER (is_payment) AS payments
FROM timed_actions LEFT JOIN user_info USING (user_id)
GROUP BY day, city
