SELECT task_id, start_date IS NOT NULL AS valid, start_date, end_date, start_age, end_age, professionals, cities,
       wanted_sex AS sex, keywords, category_ids, target_page_flow
FROM task LEFT JOIN valid_tasks USING (task_id)
