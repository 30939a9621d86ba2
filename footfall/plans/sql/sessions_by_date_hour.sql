SELECT first_t::DATE::VARCHAR AS day, strftime(first_t, '%Y-%m-%d_%H') AS date_hour, count(*) AS sessions,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS day_share
FROM sessions
GROUP BY day, date_hour
