SELECT grouping(age_band, professional, city, sex)::INTEGER AS rolled_up, age_band, professional, city, sex,
       count(*) AS sessions, count(DISTINCT user_id) AS users, count(*) FILTER (has_order) AS order_sessions,
       avg(visit_length) AS mean_visit_length, avg(step_length) AS mean_step_length
FROM (SELECT *, CASE WHEN age BETWEEN 0 AND 119 THEN age // 10 * 10 END AS age_band FROM session_profiles)
GROUP BY CUBE (age_band, professional, city, sex)
HAVING count(*) > 0
