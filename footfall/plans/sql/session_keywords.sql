SELECT session_id, array_to_string(keyword_list, ',') AS search_keywords FROM sessions
