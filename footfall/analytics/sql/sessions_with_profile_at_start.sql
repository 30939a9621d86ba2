WITH updated AS (
    SELECT * FROM sessions JOIN user_info_update USING (user_id)
    WHERE changed_at <= first_t
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT session_id, user_id, start_time, update_id, age, professional, city, sex FROM updated
WHERE change_type <> 'delete'
UNION ALL
SELECT session_id, user_id, start_time, NULL, age, professional, city, sex
FROM session_profiles ANTI JOIN updated USING (session_id)
