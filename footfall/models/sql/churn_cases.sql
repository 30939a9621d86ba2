SELECT user_id, count(DISTINCT t::DATE) FILTER (t >= '2024-01-15' AND t < '2024-02-12') AS active_days,
       NOT bool_or(t >= '2024-02-12' AND t < '2024-02-26') AS churned
FROM user_actions
GROUP BY user_id
HAVING active_days > 0
