WITH sorted AS (
    SELECT day, measure, count(*) AS n, list(value ORDER BY value) AS v
    FROM sessions,
         unnest([first_t::DATE::VARCHAR, 'all']) AS days (day),
         (VALUES ('visit_length', visit_length), ('step_length', step_length)) AS measures (measure, value)
    GROUP BY day, measure
)
SELECT day, measure, n AS sessions, v[(n * 50 + 99) // 100] AS p50, v[(n * 90 + 99) // 100] AS p90,
       v[(n * 99 + 99) // 100] AS p99, v[n] AS maximum
FROM sorted
