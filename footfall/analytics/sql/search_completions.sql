WITH eligible AS (
    SELECT folded AS keyword, count(DISTINCT user_id) AS users
    FROM dated_actions WHERE folded IS NOT NULL GROUP BY folded HAVING users >= 3
)
SELECT typed, row_number() OVER (PARTITION BY typed ORDER BY users DESC, keyword)::INT AS rank, keyword, users
FROM (SELECT *, left(keyword, unnest(generate_series(1, length(keyword)))) AS typed FROM eligible)
QUALIFY rank <= 5
