SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, keyword))::INTEGER AS rank,
       keyword, count(*) AS searches
FROM (SELECT date_trunc('hour', t)::VARCHAR AS hour_start,
             trim(regexp_replace(lower(search_keyword), '[ \t\r\n\x{3000}]+', ' ', 'g'), ' ') AS keyword
      FROM live_actions)
WHERE keyword <> ''
GROUP BY hour_start, keyword
QUALIFY rank <= 5
