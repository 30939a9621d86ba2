WITH daily AS (
    SELECT t::DATE AS day, folded AS keyword, count(*) AS searches FROM timed_actions WHERE folded IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT this.day, this.keyword, this.searches, coalesce(sum(prior.searches), 0)::BIGINT AS prior_searches,
           7 * (this.searches + 1) / (prior_searches + 7) AS growth
    FROM daily AS this
    LEFT JOIN daily AS prior ON prior.keyword = this.keyword AND prior.day BETWEEN this.day - 7 AND this.day - 1
    GROUP BY this.day, this.keyword, this.searches
)
SELECT day::VARCHAR AS day, (row_number()
           OVER (PARTITION BY day ORDER BY growth DESC, searches DESC, keyword))::INTEGER AS rank,
       keyword, searches, prior_searches, growth
FROM compared
QUALIFY rank <= 10
