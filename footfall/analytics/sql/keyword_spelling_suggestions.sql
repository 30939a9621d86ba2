WITH keywords AS (
    SELECT folded AS keyword, length(folded) AS n, count(*) AS searches FROM dated_actions WHERE folded IS NOT NULL
    GROUP BY ALL
),
-- One edit leaves the first or the last character of a long enough text alone.
plausible AS MATERIALIZED (
    SELECT a.keyword, a.searches, b.keyword AS suggestion, b.searches AS suggestion_searches,
           greatest(a.n, b.n) - 1 AS kept
    FROM keywords AS a JOIN keywords AS b ON b.n BETWEEN a.n - 1 AND a.n + 1
    WHERE b.n >= 4 AND b.searches >= 5 * a.searches AND (a.keyword[1] = b.keyword[1] OR a.keyword[-1] = b.keyword[-1])
)
SELECT keyword, searches, suggestion, suggestion_searches
FROM plausible
WHERE list_bool_or([left(keyword, i) = left(suggestion, i) AND right(keyword, kept - i) = right(suggestion, kept - i)
                    FOR i IN range(kept + 1)])
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY suggestion_searches DESC, suggestion) = 1
