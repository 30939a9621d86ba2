WITH events AS (
    (SELECT user_id, update_id, changed_at, change_type <> 'delete' AS present,
            username, name, age, professional, city, sex
     FROM user_info_update
     QUALIFY row_number() OVER (PARTITION BY user_id, changed_at ORDER BY update_id DESC) = 1)
    UNION ALL
    (SELECT user_id, NULL, NULL, true, username, name, age, professional, city, sex
     FROM user_info WHERE user_id IS NOT NULL
     QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY username, name, age, professional, city, sex) = 1)
),
turns AS (
    SELECT *, CASE WHEN present THEN json_array(username, name, age, professional, city, sex)::VARCHAR END AS profile
    FROM events
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) AS ended_at FROM turns
)
SELECT user_id, update_id, strftime(changed_at, '%Y-%m-%d %H:%M:%S') AS valid_from,
       strftime(ended_at, '%Y-%m-%d %H:%M:%S') AS valid_to, ended_at IS NULL AS is_current,
       username, name, age, professional, city, sex
FROM periods
WHERE present
