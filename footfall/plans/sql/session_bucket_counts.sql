SELECT measure, bucket, count(session_id) AS sessions, (SELECT count(*) FROM session_profiles) AS session_count
FROM buckets LEFT JOIN session_profiles ON if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high
GROUP BY measure, bucket
