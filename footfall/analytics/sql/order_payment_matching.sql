SELECT o.user_id, o.product_id, o.t::VARCHAR AS order_time, min(p.t)::VARCHAR AS pay_time,
       min(p.s) - o.s AS wait_seconds
FROM (SELECT DISTINCT user_id, unnest(ordered_products) AS product_id, t, s FROM user_actions) AS o
LEFT JOIN (SELECT DISTINCT user_id, unnest(paid_products) AS product_id, t, s FROM user_actions) AS p
       ON p.user_id = o.user_id AND p.product_id = o.product_id AND p.s BETWEEN o.s AND o.s + 86400
GROUP BY o.user_id, o.product_id, o.t, o.s
