SELECT session_id, user_id, start_time, end_time, visit_length, step_length, len(keyword_list) AS keywords,
       len(category_list) AS categories
FROM sessions
