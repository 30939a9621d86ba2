SELECT session_id, min(user_id) AS user_id, min(t)::VARCHAR AS start_time, max(t)::VARCHAR AS end_time,
       max(s) - min(s) AS visit_length, count(*) AS step_length,
       CASE WHEN bool_and(in_log) THEN 'kept' WHEN bool_or(in_log) THEN 'updated' ELSE 'inserted' END AS change
FROM (SELECT session_id, user_id, t, s, true AS in_log FROM timed_actions
      UNION ALL
      SELECT session_id, user_id, t, s, false FROM feed_actions)
WHERE session_id IS NOT NULL
GROUP BY session_id
