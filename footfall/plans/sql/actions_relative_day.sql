SELECT * FROM user_visit_action WHERE date = '2024-01-31'
