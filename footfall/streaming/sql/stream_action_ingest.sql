SELECT date_trunc('hour', received_at)::VARCHAR AS hour_start,
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN t IS NULL THEN 'bad_time'
            WHEN received_at > t + INTERVAL 600 SECOND THEN 'late'
            WHEN received_at < t - INTERVAL 600 SECOND THEN 'ahead'
            ELSE 'on_time' END AS outcome,
       count(*) AS messages, sum(deliveries - 1)::BIGINT AS redeliveries
FROM feed_messages
GROUP BY hour_start, outcome
