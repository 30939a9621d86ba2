SELECT user_visit_action.*
FROM user_visit_action, valid_tasks
WHERE task_id = 1 AND date >= start_date AND (end_date IS NULL OR date <= end_date)
