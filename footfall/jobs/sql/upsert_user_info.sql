SELECT user_id, username, name, age, professional, city, sex, update_id
FROM user_info_update
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND change_type <> 'delete'
UNION ALL
SELECT user_id, username, name, age, professional, city, sex, NULL
FROM user_info ANTI JOIN user_info_update USING (user_id)
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY username, name, age, professional, city, sex) = 1
