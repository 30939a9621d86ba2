WITH payers AS (
    SELECT user_id, max(t) AS last_paid, count(DISTINCT t::DATE) AS pay_days,
           len(list_distinct(flatten(list(paid_products)))) AS products
    FROM user_actions
    WHERE is_payment
    GROUP BY user_id
)
SELECT user_id, last_paid::VARCHAR AS last_pay_time, pay_days, products,
       (1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY pay_days) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY products) - 1) // count(*) OVER ())::INTEGER AS breadth_score
FROM payers
