WITH searched AS (
    SELECT session_id, min(s) AS reached FROM session_actions WHERE is_search GROUP BY session_id
),
clicked AS (
    SELECT session_id, min(s) AS reached FROM session_actions JOIN searched USING (session_id)
    WHERE is_click AND s >= searched.reached GROUP BY session_id
),
ordered AS (
    SELECT session_id, min(s) AS reached FROM session_actions JOIN clicked USING (session_id)
    WHERE is_order AND s >= clicked.reached GROUP BY session_id
),
paid AS (
    SELECT session_id, min(s) AS reached FROM session_actions JOIN ordered USING (session_id)
    WHERE is_payment AND s >= ordered.reached GROUP BY session_id
)
SELECT first_t::DATE::VARCHAR AS day, count(*) AS sessions, count(searched.reached) AS searched,
       count(clicked.reached) AS clicked, count(ordered.reached) AS ordered, count(paid.reached) AS paid,
       count(paid.reached) / nullif(count(searched.reached), 0) AS conversion
FROM sessions
LEFT JOIN searched USING (session_id) LEFT JOIN clicked USING (session_id)
LEFT JOIN ordered USING (session_id) LEFT JOIN paid USING (session_id)
GROUP BY day
