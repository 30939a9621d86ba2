WITH crawlers AS (
    SELECT session_id FROM task_actions
    WHERE task_id = 1
    QUALIFY count(*) OVER (PARTITION BY session_id ORDER BY s RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) >= 30
),
ratios AS (
    SELECT task_id, bucket, count(step_length) AS session_count,
           avg((if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high)::INT::DOUBLE) AS share,
           if(share * 8 % 2 = 1, ceil(share * 100) / 100, printf('%.2f', share)::DOUBLE) AS ratio
    FROM buckets, valid_tasks LEFT JOIN (FROM task_matches ANTI JOIN crawlers USING (session_id)) USING (task_id)
    WHERE task_id = 1
    GROUP BY task_id, bucket
)
SELECT task_id, session_count,
       max(ratio) FILTER (bucket = '1s_3s') AS visit_length_1s_3s_ratio,
       max(ratio) FILTER (bucket = '4s_6s') AS visit_length_4s_6s_ratio,
       max(ratio) FILTER (bucket = '7s_9s') AS visit_length_7s_9s_ratio,
       max(ratio) FILTER (bucket = '10s_30s') AS visit_length_10s_30s_ratio,
       max(ratio) FILTER (bucket = '30s_60s') AS visit_length_30s_60s_ratio,
       max(ratio) FILTER (bucket = '1m_3m') AS visit_length_1m_3m_ratio,
       max(ratio) FILTER (bucket = '3m_10m') AS visit_length_3m_10m_ratio,
       max(ratio) FILTER (bucket = '10m_30m') AS visit_length_10m_30m_ratio,
       max(ratio) FILTER (bucket = '30m') AS visit_length_30m_ratio,
       max(ratio) FILTER (bucket = '1_3') AS step_length_1_3_ratio,
       max(ratio) FILTER (bucket = '4_6') AS step_length_4_6_ratio,
       max(ratio) FILTER (bucket = '7_9') AS step_length_7_9_ratio,
       max(ratio) FILTER (bucket = '10_30') AS step_length_10_30_ratio,
       max(ratio) FILTER (bucket = '30_60') AS step_length_30_60_ratio,
       max(ratio) FILTER (bucket = '60') AS step_length_60_ratio
FROM ratios
GROUP BY task_id, session_count
