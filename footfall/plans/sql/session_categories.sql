SELECT session_id, array_to_string(category_list, ',') AS click_category_ids FROM sessions
