SELECT user_id, click_category_id FROM user_visit_action WHERE click_category_id IS NOT NULL AND user_id IS NOT NULL
