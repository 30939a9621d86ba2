SELECT session_id, min(user_id) AS user_id, max(burst) AS peak_actions, arg_max(t, (burst, -s))::VARCHAR AS peak_time,
       count(*) AS step_length, count(DISTINCT click_product_id) AS products, count(*) FILTER (is_order) AS orders
FROM (SELECT *, count(*) OVER (PARTITION BY session_id ORDER BY s RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS burst
      FROM session_actions)
GROUP BY session_id
HAVING max(burst) >= 30
