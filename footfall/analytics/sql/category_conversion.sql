WITH bought AS (
    SELECT session_id, flatten(list(ordered_categories)) AS ordered_list, flatten(list(paid_categories)) AS paid_list
    FROM session_actions
    GROUP BY session_id
)
SELECT category_id, count(*) AS browsed, count(*) FILTER (list_contains(ordered_list, category_id)) AS ordered,
       count(*) FILTER (list_contains(ordered_list, category_id) AND list_contains(paid_list, category_id)) AS paid,
       ordered / browsed AS order_rate, paid / nullif(ordered, 0) AS pay_rate
FROM (SELECT DISTINCT session_id, click_category_id AS category_id FROM session_actions) JOIN bought USING (session_id)
WHERE category_id IS NOT NULL
GROUP BY category_id
