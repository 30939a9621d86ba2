SELECT session_id, row_number() OVER trail AS step_no, page_id, lead(page_id) OVER trail AS next_page,
       first_t < TIMESTAMP '2024-02-12' AS is_training
FROM session_actions JOIN sessions USING (session_id)
WHERE page_id IS NOT NULL
WINDOW trail AS (PARTITION BY session_id ORDER BY s, page_id)
QUALIFY next_page IS NOT NULL
