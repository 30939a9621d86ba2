WITH active AS (
    SELECT user_id, day, day - lag(day) OVER (PARTITION BY user_id ORDER BY day) AS pause
    FROM (SELECT DISTINCT user_id, t::DATE AS day FROM user_actions)
)
SELECT today::VARCHAR AS day, count(*) FILTER (active.day = today) AS users_1d,
       count(DISTINCT user_id) FILTER (active.day > today - 7) AS users_7d, count(DISTINCT user_id) AS users_28d,
       count(*) FILTER (active.day = today AND pause IS NULL) AS new_users,
       count(*) FILTER (active.day = today AND pause > 7) AS revived_users
FROM (SELECT DISTINCT day AS today FROM active) JOIN active ON active.day BETWEEN today - 27 AND today
GROUP BY today
