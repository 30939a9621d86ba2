WITH site AS (
    SELECT count(*) AS everyone, count(*) FILTER (has_order) AS ordering
    FROM sessions SEMI JOIN user_info USING (user_id)
),
matches AS (
    SELECT DISTINCT session_id, has_order, a.age_band, p.professional, c.city, x.sex, k.keyword,
           g.category_id::BIGINT AS category_id
    FROM session_profiles AS own,
         unnest([CASE WHEN age BETWEEN 0 AND 119 THEN age - age % 10 END, NULL]) AS a(age_band),
         unnest([own.professional, NULL]) AS p(professional), unnest([own.city, NULL]) AS c(city),
         unnest([own.sex, NULL]) AS x(sex), unnest(keyword_list || [NULL]) AS k(keyword),
         unnest(category_list || [NULL]) AS g(category_id)
    WHERE list_count([a.age_band::VARCHAR, p.professional, c.city, x.sex, k.keyword, g.category_id]) BETWEEN 1 AND 3
),
segments AS (
    SELECT age_band, professional, city, sex, keyword, category_id,
           count(*) AS sessions, count(*) FILTER (has_order) AS order_sessions
    FROM matches
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY order_sessions * everyone - sessions * ordering DESC, age_band NULLS FIRST,
           professional NULLS FIRST, city NULLS FIRST, sex NULLS FIRST, keyword NULLS FIRST, category_id NULLS FIRST
       )::INT AS rank,
       segments.*, (order_sessions * everyone - sessions * ordering) / everyone AS excess
FROM segments, site
WHERE excess > 0
QUALIFY rank <= 100
