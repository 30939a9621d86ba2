SELECT keyword, (row_number() OVER (PARTITION BY keyword ORDER BY count(DISTINCT session_id) DESC,
           next_keyword))::INTEGER AS rank,
       next_keyword, count(DISTINCT session_id) AS sessions
FROM (SELECT session_id, folded AS keyword, lead(folded) OVER trail AS next_keyword, lead(s) OVER trail - s AS gap
      FROM session_actions
      WHERE folded IS NOT NULL
      WINDOW trail AS (PARTITION BY session_id ORDER BY s, folded))
WHERE next_keyword <> keyword AND gap <= 300
GROUP BY keyword, next_keyword
QUALIFY rank <= 3
