WITH task_filters AS (
    SELECT task_id, unnest([1, 2, 3, 4, 5, 6]) AS filter_no,
           unnest(['age', 'professionals', 'cities', 'sex', 'keywords', 'categories']) AS filter_name,
           unnest([start_age IS NOT NULL AND end_age IS NOT NULL, professionals IS NOT NULL, cities IS NOT NULL,
                   wanted_sex IS NOT NULL, keywords IS NOT NULL, category_ids IS NOT NULL]) AS active
    FROM valid_tasks
)
SELECT task_id, filter_no, filter_name, active, count(session_id) AS candidates,
       count(*) FILTER (passes[filter_no]) AS pass_alone,
       count(*) FILTER (list_bool_and(passes[1:filter_no])) AS pass_so_far
FROM task_filters LEFT JOIN (SELECT * FROM task_candidates WHERE cut) USING (task_id)
GROUP BY task_id, filter_no, filter_name, active
