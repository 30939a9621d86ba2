SELECT user_id, t::DATE::VARCHAR AS day, (list(t ORDER BY t))[100]::VARCHAR AS alert_time, count(*) AS clicks
FROM user_actions
WHERE is_click
GROUP BY user_id, day
HAVING count(*) >= 100
