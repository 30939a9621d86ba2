WITH moments AS (
    SELECT DISTINCT unnest([first_t, date_trunc('hour', first_t)]) AS moment FROM sessions
),
open_at AS (
    SELECT moment, count(session_id) AS open, count(*) FILTER (first_t = moment) AS started
    FROM moments LEFT JOIN sessions ON moment BETWEEN first_t AND last_t
    GROUP BY moment
)
SELECT date_trunc('hour', moment)::VARCHAR AS hour_start, sum(started)::BIGINT AS started, max(open) AS peak_open,
       arg_min(moment, (-open, moment))::VARCHAR AS peak_time
FROM open_at
GROUP BY hour_start
