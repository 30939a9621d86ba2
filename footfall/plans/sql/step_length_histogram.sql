SELECT bucket, count(session_id) AS sessions
FROM buckets LEFT JOIN session_profiles ON step_length BETWEEN low AND high
WHERE measure = 'step_length'
GROUP BY bucket
