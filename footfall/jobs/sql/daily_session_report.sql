SELECT * EXCLUDE (task_id) FROM reports WHERE date IS NOT NULL
