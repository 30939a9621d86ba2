SELECT category_id, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers,
       avg(gap) AS mean_gap_days, median(gap::DOUBLE) AS median_gap_days
FROM (SELECT *, day - lag(day) OVER (PARTITION BY user_id, category_id ORDER BY day) AS gap
      FROM (SELECT DISTINCT user_id, unnest(paid_categories) AS category_id, t::DATE AS day FROM user_actions))
GROUP BY category_id
