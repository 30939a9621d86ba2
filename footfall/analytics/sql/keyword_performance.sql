SELECT folded AS keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (followed) AS clicked, count(*) FILTER (followed) / count(*) AS click_rate
FROM (SELECT folded, session_id,
             EXISTS (SELECT 1 FROM session_actions AS c
                     WHERE c.is_click AND c.session_id = a.session_id AND c.s BETWEEN a.s + 1 AND a.s + 60) AS followed
      FROM session_actions AS a
      WHERE folded IS NOT NULL)
GROUP BY folded
