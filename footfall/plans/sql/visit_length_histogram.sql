SELECT bucket, count(session_id) AS sessions
FROM buckets LEFT JOIN session_profiles ON visit_length BETWEEN low AND high
WHERE measure = 'visit_length'
GROUP BY bucket
