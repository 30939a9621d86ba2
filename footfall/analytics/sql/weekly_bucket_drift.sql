WITH shares AS (
    SELECT date_trunc('week', first_t)::DATE AS monday, measure, bucket, count(*) AS n,
           avg((if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high)::INT) AS share
    FROM sessions, buckets
    GROUP BY monday, measure, bucket
)
SELECT this.monday::VARCHAR AS week, this.measure, this.n AS sessions, coalesce(prior.n, 0) AS previous_sessions,
       sum(abs(this.share - prior.share)) / 2 AS drift
FROM shares AS this
LEFT JOIN shares AS prior ON prior.monday = this.monday - 7 AND prior.measure = this.measure
    AND prior.bucket = this.bucket
GROUP BY ALL
