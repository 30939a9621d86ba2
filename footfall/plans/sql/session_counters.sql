SELECT count(*) AS session_count,
       count(*) FILTER (visit_length BETWEEN 0 AND 0) AS visit_length_0s,
       count(*) FILTER (visit_length BETWEEN 1 AND 3) AS visit_length_1s_3s,
       count(*) FILTER (visit_length BETWEEN 4 AND 6) AS visit_length_4s_6s,
       count(*) FILTER (visit_length BETWEEN 7 AND 9) AS visit_length_7s_9s,
       count(*) FILTER (visit_length BETWEEN 10 AND 30) AS visit_length_10s_30s,
       count(*) FILTER (visit_length BETWEEN 31 AND 60) AS visit_length_30s_60s,
       count(*) FILTER (visit_length BETWEEN 61 AND 180) AS visit_length_1m_3m,
       count(*) FILTER (visit_length BETWEEN 181 AND 600) AS visit_length_3m_10m,
       count(*) FILTER (visit_length BETWEEN 601 AND 1800) AS visit_length_10m_30m,
       count(*) FILTER (visit_length >= 1801) AS visit_length_30m,
       count(*) FILTER (step_length BETWEEN 1 AND 3) AS step_length_1_3,
       count(*) FILTER (step_length BETWEEN 4 AND 6) AS step_length_4_6,
       count(*) FILTER (step_length BETWEEN 7 AND 9) AS step_length_7_9,
       count(*) FILTER (step_length BETWEEN 10 AND 30) AS step_length_10_30,
       count(*) FILTER (step_length BETWEEN 31 AND 60) AS step_length_30_60,
       count(*) FILTER (step_length >= 61) AS step_length_60
FROM session_profiles
