SELECT measure, bucket,
       count(*) FILTER (if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high) AS sessions
FROM buckets, reported_sessions
WHERE task_id = 1
GROUP BY measure, bucket
