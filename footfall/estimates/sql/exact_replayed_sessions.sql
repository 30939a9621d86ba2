WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) AS size
    FROM (SELECT DISTINCT session_id, click_product_id FROM session_actions WHERE click_product_id IS NOT NULL)
    QUALIFY size >= 10
)
SELECT a.session_id AS session_a, b.session_id AS session_b, count(*) AS shared_products,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members AS a JOIN members AS b USING (click_product_id)
WHERE a.session_id < b.session_id
GROUP BY a.session_id, b.session_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
