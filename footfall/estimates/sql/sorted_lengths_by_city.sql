SELECT city, list(visit_length ORDER BY visit_length) AS visit_lengths,
       list(step_length ORDER BY step_length) AS step_lengths
FROM session_profiles
WHERE city IS NOT NULL
GROUP BY city
