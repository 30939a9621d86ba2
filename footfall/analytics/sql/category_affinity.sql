WITH browsed AS (
    SELECT *, count(*) OVER (PARTITION BY category) AS reach
    FROM (SELECT DISTINCT session_id, click_category_id AS category FROM session_actions
        WHERE click_category_id IS NOT NULL)
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS sessions_both, a.reach AS sessions_a,
       b.reach AS sessions_b, count(*) * (SELECT count(DISTINCT session_id) FROM browsed) / (a.reach * b.reach) AS lift,
       count(*) / (a.reach + b.reach - count(*)) AS jaccard
FROM browsed AS a JOIN browsed AS b ON a.session_id = b.session_id AND a.category < b.category
GROUP BY a.category, b.category, a.reach, b.reach
HAVING count(*) >= 3
