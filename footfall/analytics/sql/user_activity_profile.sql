WITH streaks AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS anchor
          FROM (SELECT DISTINCT user_id, t::DATE AS day FROM user_actions))
    GROUP BY user_id, anchor
),
likings AS (
    SELECT user_id, click_category_id, count(*) AS n FROM user_actions WHERE click_category_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (is_search) AS searches,
       count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_order) AS orders,
       count(*) FILTER (is_payment) AS payments,
       min(t)::VARCHAR AS first_time, max(t)::VARCHAR AS last_time, count(DISTINCT t::DATE) AS active_days,
       (SELECT max(days) FROM streaks WHERE streaks.user_id = a.user_id) AS longest_streak,
       (SELECT arg_min(click_category_id, (-n, click_category_id)) FROM likings
           WHERE likings.user_id = a.user_id) AS top_category
FROM user_actions AS a
GROUP BY user_id
