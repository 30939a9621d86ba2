WITH hours AS (
    SELECT hour, count(session_id) AS n
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-02-26', INTERVAL 1 HOUR) AS clock (hour)
    LEFT JOIN sessions ON date_trunc('hour', first_t) = hour
    GROUP BY hour
),
compared AS (
    SELECT *, (median(n) OVER (PARTITION BY hour(hour) ORDER BY hour ROWS BETWEEN 7 PRECEDING
               AND 1 PRECEDING))::BIGINT AS baseline
    FROM hours
)
SELECT hour::VARCHAR AS hour_start, n AS sessions, baseline,
       CASE WHEN n > 2 * baseline + 5 THEN 'spike' WHEN baseline > 2 * n + 5 THEN 'drop' ELSE 'normal' END AS flag
FROM compared
WHERE hour >= TIMESTAMP '2024-01-08'
