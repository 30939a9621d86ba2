SELECT session_id, max(s) - min(s) AS visit_length, count(*) FILTER (is_search) AS searches,
       count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_order) AS orders,
       count(*) FILTER (is_payment) AS payments
FROM session_actions
GROUP BY session_id
