SELECT task_id, count(date) AS actions, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions
FROM valid_tasks LEFT JOIN user_visit_action ON date >= start_date AND date <= coalesce(end_date, date)
GROUP BY task_id
