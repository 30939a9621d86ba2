WITH first_orders AS (
    SELECT session_id, min(s) AS ordered_at FROM session_actions WHERE is_order GROUP BY session_id
),
lead_up AS (
    SELECT session_id, s, page_id FROM session_actions JOIN first_orders USING (session_id)
    WHERE page_id IS NOT NULL AND s < ordered_at
    QUALIFY page_id IS DISTINCT FROM lag(page_id) OVER (PARTITION BY session_id ORDER BY s, page_id)
),
paths AS (
    SELECT coalesce(array_to_string((list(page_id ORDER BY s, page_id) FILTER (page_id IS NOT NULL))[-3:], '>'),
               '') AS path
    FROM first_orders LEFT JOIN lead_up USING (session_id)
    GROUP BY session_id
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, path))::INTEGER AS rank, path, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM paths
GROUP BY path
QUALIFY rank <= 50
