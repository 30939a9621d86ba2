SELECT session_id, user_id, start_time, visit_length, step_length, age, professional, city, sex
FROM task_candidates
WHERE task_id = 5 AND NOT cut AND passes[2]
