SELECT session_id, user_id, array_to_string(keyword_list, ',') AS search_keywords,
       array_to_string(category_list, ',') AS click_category_ids, start_time, end_time, visit_length, step_length
FROM sessions
