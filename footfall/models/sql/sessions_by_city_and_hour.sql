SELECT city, date_trunc('hour', first_t) AS hour, count(*) AS sessions
FROM session_profiles
WHERE city IS NOT NULL
GROUP BY city, hour
