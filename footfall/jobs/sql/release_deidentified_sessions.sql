WITH people AS (
    SELECT user_id, professional, city, CASE WHEN age BETWEEN 0 AND 119 THEN age - age % 10 END AS age_band, sex
    FROM user_info SEMI JOIN sessions USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age, professional, city, sex) = 1
),
level_0 AS (SELECT *, count(*) OVER (PARTITION BY professional, city, age_band, sex) AS size FROM people),
level_1 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY city, age_band, sex) AS size) FROM level_0 WHERE size < 10),
level_2 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY age_band, sex) AS size) FROM level_1 WHERE size < 10),
level_3 AS (SELECT * REPLACE (count(*) OVER (PARTITION BY sex) AS size) FROM level_2 WHERE size < 10),
level_4 AS (SELECT * REPLACE (count(*) OVER () AS size) FROM level_3 WHERE size < 10),
shown AS (
    SELECT user_id, size, 0 AS level, professional, city, age_band, sex FROM level_0
    UNION ALL SELECT user_id, size, 1, NULL, city, age_band, sex FROM level_1
    UNION ALL SELECT user_id, size, 2, NULL, NULL, age_band, sex FROM level_2
    UNION ALL SELECT user_id, size, 3, NULL, NULL, NULL, sex FROM level_3
    UNION ALL SELECT user_id, size, 4, NULL, NULL, NULL, NULL FROM level_4
)
SELECT level, professional, city, age_band, sex, start_time[:10] AS day, visit_length, step_length
FROM shown JOIN sessions USING (user_id)
WHERE size >= 10
