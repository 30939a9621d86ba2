SELECT city, (row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, click_product_id))::INTEGER AS rank,
       click_product_id AS product_id, count(*) AS clicks, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS city_share
FROM user_visit_action JOIN user_info USING (user_id)
WHERE click_product_id IS NOT NULL AND city IS NOT NULL
GROUP BY city, click_product_id
QUALIFY rank <= 3
