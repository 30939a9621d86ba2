WITH examples AS (
    SELECT search_keyword AS keyword, t < TIMESTAMP '2024-02-12' AS is_training,
           (SELECT arg_min(click_category_id, (s, click_category_id)) FROM session_actions AS c
            WHERE c.session_id = a.session_id AND c.s BETWEEN a.s + 1 AND a.s + 60) AS label
    FROM session_actions AS a
    WHERE is_search
)
SELECT keyword, label, count(*) AS examples,
       keyword IN (SELECT keyword FROM examples WHERE is_training AND label IS NOT NULL) AS seen
FROM examples
WHERE NOT is_training AND label IS NOT NULL
GROUP BY keyword, label
