SELECT session_id, bool_or(is_order) AS ordered
FROM session_actions
GROUP BY session_id
HAVING min(t) >= TIMESTAMP '2024-02-12' AND coalesce(min(s) FILTER (is_order) > min(s) + 30, true)
