WITH marked AS (
    SELECT *, coalesce(s - lag(s) OVER (PARTITION BY user_id ORDER BY s) > 1800, true) AS opens
    FROM live_actions
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(t)::VARCHAR AS start_time, max(t)::VARCHAR AS end_time, count(*) AS actions,
       count(*) FILTER (order_category_ids <> '' OR order_product_ids <> '') AS orders
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY s) AS visit_no FROM marked)
GROUP BY user_id, visit_no
