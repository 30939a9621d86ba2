SELECT * EXCLUDE (task_id, date) FROM reports WHERE task_id IS NULL AND date IS NULL
