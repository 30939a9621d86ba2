WITH namings AS (
    SELECT click_product_id AS product_id, 'click' AS way, click_category_id, user_id, t
    FROM timed_actions WHERE click_product_id IS NOT NULL
    UNION ALL SELECT unnest(ordered_products), 'order', NULL, user_id, t FROM timed_actions
    UNION ALL SELECT unnest(paid_products), 'payment', NULL, user_id, t FROM timed_actions
),
categories AS (
    SELECT product_id, click_category_id AS category_id,
           count(*) / sum(count(*)) OVER (PARTITION BY product_id) AS category_share
    FROM namings WHERE click_category_id IS NOT NULL
    GROUP BY product_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, click_category_id) = 1
)
SELECT product_id, category_id, category_share, count(*) FILTER (way = 'click') AS clicks,
       count(*) FILTER (way = 'order') AS orders, count(*) FILTER (way = 'payment') AS payments,
       count(DISTINCT user_id) FILTER (way = 'payment') AS buyers,
       min(t)::VARCHAR AS first_time, max(t)::VARCHAR AS last_time
FROM namings LEFT JOIN categories USING (product_id)
GROUP BY product_id, category_id, category_share
