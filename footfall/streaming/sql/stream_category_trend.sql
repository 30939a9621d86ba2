SELECT (time_bucket(INTERVAL 10 MINUTE, t) - steps_back * INTERVAL 10 MINUTE)::VARCHAR AS window_start,
       click_category_id AS category_id, count(*) AS clicks
FROM live_actions, range(6) AS windows (steps_back)
WHERE click_category_id IS NOT NULL
GROUP BY window_start, category_id
