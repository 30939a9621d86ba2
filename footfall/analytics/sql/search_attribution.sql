WITH searches AS (
    SELECT user_id, s, min(search_keyword) AS keyword FROM user_actions WHERE is_search GROUP BY user_id, s
),
credited AS (
    SELECT p.user_id, CASE WHEN p.s - searches.s <= 604800 THEN p.s - searches.s END AS lag, keyword AS last_keyword
    FROM (SELECT * FROM user_actions WHERE is_payment) AS p
    ASOF LEFT JOIN searches ON p.user_id = searches.user_id AND p.s >= searches.s
)
SELECT CASE WHEN lag IS NOT NULL THEN last_keyword END AS keyword, count(*) AS payments,
       count(DISTINCT user_id) AS buyers, avg(lag) AS mean_lag_seconds
FROM credited
GROUP BY keyword
