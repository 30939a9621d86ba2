SELECT page_id, count(*) AS views, count(DISTINCT session_id) AS sessions, count(*) FILTER (step = 1) AS entries,
       count(*) FILTER (dwell IS NULL) AS exits, count(*) FILTER (step = 1 AND dwell IS NULL) AS bounces,
       avg(dwell) FILTER (dwell <= 1800) AS mean_dwell_seconds
FROM (SELECT session_id, page_id, row_number() OVER trail AS step, lead(s) OVER trail - s AS dwell
      FROM session_actions
      WHERE page_id IS NOT NULL
      WINDOW trail AS (PARTITION BY session_id ORDER BY s, page_id))
GROUP BY page_id
