SELECT session_id, start_time, end_time, visit_length FROM sessions
