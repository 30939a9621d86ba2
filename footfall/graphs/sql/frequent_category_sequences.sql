WITH clicks AS MATERIALIZED (
    SELECT DISTINCT session_id, click_category_id AS category, s FROM session_actions
    WHERE click_category_id IS NOT NULL
),
total AS (
    SELECT count(DISTINCT session_id) AS n, greatest(5, n / 500) AS threshold FROM clicks
),
ones AS (
    SELECT session_id, [category] AS pattern, min(s) AS complete FROM clicks GROUP BY session_id, category
),
twos AS (
    SELECT session_id, list_append(ones.pattern, category) AS pattern, min(s) AS complete
    FROM ones JOIN clicks USING (session_id)
    WHERE s > ones.complete AND NOT list_contains(ones.pattern, category)
    GROUP BY session_id, ones.pattern, category
    QUALIFY count(*) OVER (PARTITION BY ones.pattern, category) >= (SELECT threshold FROM total)
),
threes AS (
    SELECT session_id, list_append(twos.pattern, category) AS pattern, min(s) AS complete
    FROM twos JOIN clicks USING (session_id)
    WHERE s > twos.complete AND NOT list_contains(twos.pattern, category)
    GROUP BY session_id, twos.pattern, category
    QUALIFY count(*) OVER (PARTITION BY twos.pattern, category) >= (SELECT threshold FROM total)
),
fours AS (
    SELECT session_id, list_append(threes.pattern, category) AS pattern, min(s) AS complete
    FROM threes JOIN clicks USING (session_id)
    WHERE s > threes.complete AND NOT list_contains(threes.pattern, category)
    GROUP BY session_id, threes.pattern, category
    QUALIFY count(*) OVER (PARTITION BY threes.pattern, category) >= (SELECT threshold FROM total)
)
SELECT array_to_string(categories, '>') AS pattern, len(categories)::INTEGER AS length, count(*) AS sessions,
       count(*) / (SELECT n FROM total) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) AS matches (session_id, categories)
GROUP BY categories
