WITH deleted AS (
    SELECT user_id FROM user_info_update GROUP BY user_id HAVING arg_max(change_type,
               (changed_at, update_id)) = 'delete'
),
marked AS (
    SELECT date, coalesce(
        if(user_id IS NULL,
           session_id IN (SELECT session_id FROM user_visit_action SEMI JOIN deleted USING (user_id)),
           user_id IN (SELECT user_id FROM deleted)), false) AS removed
    FROM user_visit_action
)
SELECT date, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed,
       count(*) FILTER (NOT removed) AS rows_after
FROM marked
GROUP BY date
