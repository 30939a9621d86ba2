WITH mentions AS (
    SELECT click_category_id AS category_id, 'click' AS kind FROM selected_actions WHERE task_id = 1
    UNION ALL
    SELECT unnest(ordered_categories), 'order' FROM selected_actions WHERE task_id = 1
    UNION ALL
    SELECT unnest(paid_categories), 'pay' FROM selected_actions WHERE task_id = 1
)
SELECT (row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id))::INTEGER AS rank,
       *
FROM (SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count,
             count(*) FILTER (kind = 'pay') AS pay_count
      FROM mentions
      WHERE category_id IS NOT NULL
      GROUP BY category_id)
QUALIFY rank <= 10
