SELECT DISTINCT user_id, click_product_id AS product_id, t < TIMESTAMP '2024-02-12' AS is_training
FROM user_actions
WHERE click_product_id IS NOT NULL
