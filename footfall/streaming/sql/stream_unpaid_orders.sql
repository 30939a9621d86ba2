WITH tokens AS (
    SELECT message_id, user_id, t, s, 'order' AS kind, unnest(string_split(order_product_ids, ',')) AS token
    FROM live_actions
    UNION ALL
    SELECT message_id, user_id, t, s, 'pay', unnest(string_split(pay_product_ids, ',')) FROM live_actions
),
events AS (
    SELECT DISTINCT message_id, user_id, t, s, kind,
           try_cast(regexp_extract(token, '^ *(\d{1,18}) *$', 1) AS BIGINT) AS product_id
    FROM tokens
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT message_id, product_id, user_id, t::VARCHAR AS order_time
FROM events AS o
WHERE kind = 'order' AND NOT EXISTS (
    SELECT 1 FROM events AS p
    WHERE p.kind = 'pay' AND p.user_id = o.user_id AND p.product_id = o.product_id AND p.s BETWEEN o.s AND o.s + 1800)
