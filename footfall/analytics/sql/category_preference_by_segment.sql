WITH members AS (
    SELECT DISTINCT sex, age // 10 * 10 AS age_band, user_id, click_category_id AS category_id
    FROM user_visit_action JOIN user_info USING (user_id)
    WHERE click_category_id IS NOT NULL AND sex IN ('male', 'female') AND age BETWEEN 0 AND 119
)
SELECT sex, age_band, category_id, users, segment_users,
       (users / segment_users) / (category_users / (SELECT count(DISTINCT user_id) FROM members)) AS lift
FROM (SELECT sex, age_band, category_id, count(*) AS users FROM members GROUP BY ALL)
JOIN (SELECT sex, age_band, count(DISTINCT user_id) AS segment_users FROM members GROUP BY ALL) USING (sex, age_band)
JOIN (SELECT category_id, count(DISTINCT user_id) AS category_users FROM members GROUP BY ALL) USING (category_id)
