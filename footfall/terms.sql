-- The terms that the statements in the sql folders share.
WITH dated_actions AS (
    SELECT *,
           try_strptime(
               CASE WHEN action_time NOT LIKE '0000%' THEN
                   regexp_extract(action_time, '^(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(\D|$)', 1)
               END, '%Y-%m-%d %H:%M:%S') AS t,
           coalesce(search_keyword <> '', false) AS is_search,
           click_category_id IS NOT NULL OR click_product_id IS NOT NULL AS is_click,
           coalesce(order_category_ids <> '' OR order_product_ids <> '', false) AS is_order,
           coalesce(pay_category_ids <> '' OR pay_product_ids <> '', false) AS is_payment,
           nullif(trim(regexp_replace(lower(search_keyword), '[ \t\r\n\x{3000}]+', ' ', 'g'), ' '), '') AS folded,
           list_distinct([try_cast(regexp_extract(x, '^ *(\d{1,18}) *$', 1) AS BIGINT)
                          FOR x IN string_split(order_category_ids, ',')]) AS ordered_categories,
           list_distinct([try_cast(regexp_extract(x, '^ *(\d{1,18}) *$', 1) AS BIGINT)
                          FOR x IN string_split(order_product_ids, ',')]) AS ordered_products,
           list_distinct([try_cast(regexp_extract(x, '^ *(\d{1,18}) *$', 1) AS BIGINT)
                          FOR x IN string_split(pay_category_ids, ',')]) AS paid_categories,
           list_distinct([try_cast(regexp_extract(x, '^ *(\d{1,18}) *$', 1) AS BIGINT)
                          FOR x IN string_split(pay_product_ids, ',')]) AS paid_products
    FROM user_visit_action
),
timed_actions AS (
    SELECT *, epoch(t)::BIGINT AS s FROM dated_actions WHERE t IS NOT NULL
),
session_actions AS (
    SELECT * FROM timed_actions WHERE session_id IS NOT NULL
),
user_actions AS (
    SELECT * FROM timed_actions WHERE user_id IS NOT NULL
),
sessions AS (
    SELECT session_id, min(user_id) AS user_id, min(t) AS first_t, max(t) AS last_t,
           min(t)::VARCHAR AS start_time, max(t)::VARCHAR AS end_time,
           max(s) - min(s) AS visit_length, count(*) AS step_length, bool_or(is_order) AS has_order,
           list_sort(list_distinct(list(nullif(search_keyword, '')))) AS keyword_list,
           list_sort(list_distinct(list(click_category_id)))::VARCHAR[] AS category_list
    FROM session_actions
    GROUP BY session_id
),
session_profiles AS (
    SELECT sessions.*, age, professional, city, sex FROM sessions JOIN user_info USING (user_id)
),
buckets (measure, bucket, low, high) AS (
    VALUES ('visit_length', '0s', 0, 0), ('visit_length', '1s_3s', 1, 3), ('visit_length', '4s_6s', 4, 6),
           ('visit_length', '7s_9s', 7, 9), ('visit_length', '10s_30s', 10, 30), ('visit_length', '30s_60s', 31, 60),
           ('visit_length', '1m_3m', 61, 180), ('visit_length', '3m_10m', 181, 600),
           ('visit_length', '10m_30m', 601, 1800), ('visit_length', '30m', 1801, 9223372036854775807),
           ('step_length', '1_3', 1, 3), ('step_length', '4_6', 4, 6), ('step_length', '7_9', 7, 9),
           ('step_length', '10_30', 10, 30), ('step_length', '30_60', 31, 60),
           ('step_length', '60', 61, 9223372036854775807)
),
task_documents AS (
    SELECT task_id, coalesce(try_cast(task_param AS JSON), try_cast(replace(task_param, '''', '"') AS JSON)) AS doc
    FROM task
),
task_texts AS (
    SELECT task_id, json_type(doc) = 'OBJECT' AS is_object,
           [coalesce(json_type(doc, '$.' || key), 'NULL') FOR key IN keys] AS kinds,
           [nullif(json_extract_string(doc, '$.' || key || '[0]'), '') FOR key IN keys] AS p
    FROM task_documents,
         (SELECT ['startDate', 'endDate', 'startAge', 'endAge', 'professionals', 'cities', 'sex', 'keywords',
                  'categoryIds', 'targetPageFlow'] AS keys)
),
valid_tasks AS (
    SELECT task_id, p[1] AS start_date, p[2] AS end_date,
           try_cast(p[3] AS INTEGER) AS start_age, try_cast(p[4] AS INTEGER) AS end_age,
           p[5] AS professionals, p[6] AS cities, p[7] AS wanted_sex, p[8] AS keywords, p[9] AS category_ids,
           p[10] AS target_page_flow
    FROM task_texts
    WHERE is_object AND list_has_all(['ARRAY', 'NULL'], kinds) AND p[1] IS NOT NULL
      AND list_bool_and([x IS NULL OR (regexp_full_match(x, '\d{4}-\d\d-\d\d') AND try_cast(x AS DATE) IS NOT NULL)
                         FOR x IN p[1:2]])
      AND list_bool_and([x IS NULL OR (regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS INTEGER) IS NOT NULL)
                         FOR x IN p[3:4]])
),
task_actions AS (
    SELECT task_id, session_actions.*
    FROM valid_tasks JOIN session_actions ON date >= start_date AND (end_date IS NULL OR date <= end_date)
),
-- Each task's sessions: once cut to its date range, and once from the whole log.
task_sessions AS (
    SELECT task_id, true AS cut, session_id, min(user_id) AS user_id, min(t)::VARCHAR AS start_time,
           max(s) - min(s) AS visit_length, count(*) AS step_length,
           list_sort(list_distinct(list(nullif(search_keyword, '')))) AS keyword_list,
           list_sort(list_distinct(list(click_category_id)))::VARCHAR[] AS category_list
    FROM task_actions
    GROUP BY task_id, session_id
    UNION ALL
    SELECT task_id, false, session_id, user_id, start_time, visit_length, step_length, keyword_list, category_list
    FROM valid_tasks, sessions
),
task_candidates AS (
    SELECT task_sessions.*, age, professional, city, sex,
           [coalesce(passed, false) FOR passed IN [
               start_age IS NULL OR end_age IS NULL OR age BETWEEN start_age AND end_age,
               professionals IS NULL OR list_contains(string_split(professionals, ','), nullif(professional, '')),
               cities IS NULL OR list_contains(string_split(cities, ','), nullif(city, '')),
               wanted_sex IS NULL OR sex = wanted_sex,
               keywords IS NULL OR list_has_any(string_split(keywords, ','), keyword_list),
               category_ids IS NULL OR list_has_any(string_split(category_ids, ','), category_list)]] AS passes
    FROM task_sessions JOIN valid_tasks USING (task_id) JOIN user_info USING (user_id)
),
task_matches AS (
    SELECT * FROM task_candidates WHERE cut AND list_bool_and(passes)
),
selected_actions AS (
    SELECT * FROM task_actions SEMI JOIN task_matches USING (task_id, session_id)
),
-- The sessions of every report: one per task, one per date, and one for the whole log, which has neither.
-- Rows without lengths keep the reports that have no session.
reported_sessions AS (
    SELECT task_id, visit_length, step_length FROM valid_tasks LEFT JOIN task_matches USING (task_id)
    UNION ALL BY NAME
    SELECT date, visit_length, step_length
    FROM (SELECT date, min(user_id) AS user_id, max(s) - min(s) AS visit_length, count(*) AS step_length
          FROM session_actions WHERE date IS NOT NULL GROUP BY date, session_id)
    JOIN user_info USING (user_id)
    UNION ALL BY NAME
    SELECT visit_length, step_length FROM (SELECT 1) LEFT JOIN session_profiles ON true
),
-- A double is exactly halfway between two hundredths only if it is an odd number of eighths.
report_ratios AS (
    SELECT task_id, date, bucket, count(step_length) AS session_count,
           avg((if(measure = 'visit_length', visit_length, step_length) BETWEEN low AND high)::INT::DOUBLE) AS share,
           if(share * 8 % 2 = 1, ceil(share * 100) / 100, printf('%.2f', share)::DOUBLE) AS ratio
    FROM reported_sessions, buckets
    GROUP BY task_id, date, bucket
),
reports AS (
    SELECT task_id, date, session_count,
           max(ratio) FILTER (bucket = '1s_3s') AS visit_length_1s_3s_ratio,
           max(ratio) FILTER (bucket = '4s_6s') AS visit_length_4s_6s_ratio,
           max(ratio) FILTER (bucket = '7s_9s') AS visit_length_7s_9s_ratio,
           max(ratio) FILTER (bucket = '10s_30s') AS visit_length_10s_30s_ratio,
           max(ratio) FILTER (bucket = '30s_60s') AS visit_length_30s_60s_ratio,
           max(ratio) FILTER (bucket = '1m_3m') AS visit_length_1m_3m_ratio,
           max(ratio) FILTER (bucket = '3m_10m') AS visit_length_3m_10m_ratio,
           max(ratio) FILTER (bucket = '10m_30m') AS visit_length_10m_30m_ratio,
           max(ratio) FILTER (bucket = '30m') AS visit_length_30m_ratio,
           max(ratio) FILTER (bucket = '1_3') AS step_length_1_3_ratio,
           max(ratio) FILTER (bucket = '4_6') AS step_length_4_6_ratio,
           max(ratio) FILTER (bucket = '7_9') AS step_length_7_9_ratio,
           max(ratio) FILTER (bucket = '10_30') AS step_length_10_30_ratio,
           max(ratio) FILTER (bucket = '30_60') AS step_length_30_60_ratio,
           max(ratio) FILTER (bucket = '60') AS step_length_60_ratio
    FROM report_ratios
    GROUP BY task_id, date, session_count
),
feed_documents AS (
    SELECT message_id, received_at, count(*) AS deliveries, try_cast(payload AS JSON) AS doc
    FROM action_feed
    GROUP BY message_id, received_at, payload
),
feed_messages AS (
    SELECT message_id, received_at, deliveries, received_at::DATE::VARCHAR AS date,
           coalesce(json_type(doc) = 'OBJECT', false)
               AND list_bool_and([coalesce(json_type(doc, '$.' || key), 'NULL') IN ('NULL', 'VARCHAR')
                   FOR key IN ['session_id', 'action_time', 'search_keyword', 'order_category_ids',
                               'order_product_ids', 'pay_category_ids', 'pay_product_ids']])
               AND list_bool_and([coalesce(json_type(doc, '$.' || key), 'NULL') = 'NULL'
                   OR (json_type(doc, '$.' || key) IN ('BIGINT', 'UBIGINT')
                       AND try_cast(json_extract_string(doc, '$.' || key) AS BIGINT) IS NOT NULL)
                   FOR key IN ['user_id', 'page_id', 'click_category_id', 'click_product_id']]) AS well_formed,
           try_strptime(
               CASE WHEN (doc ->> 'action_time') NOT LIKE '0000%' THEN
                   regexp_extract(doc ->> 'action_time', '^(\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?)(\D|$)', 1)
               END, '%Y-%m-%d %H:%M:%S') AS t,
           try_cast(doc ->> 'user_id' AS BIGINT) AS user_id, doc ->> 'session_id' AS session_id,
           try_cast(doc ->> 'page_id' AS BIGINT) AS page_id, doc ->> 'search_keyword' AS search_keyword,
           try_cast(doc ->> 'click_category_id' AS BIGINT) AS click_category_id,
           try_cast(doc ->> 'click_product_id' AS BIGINT) AS click_product_id,
           doc ->> 'order_category_ids' AS order_category_ids, doc ->> 'order_product_ids' AS order_product_ids,
           doc ->> 'pay_category_ids' AS pay_category_ids, doc ->> 'pay_product_ids' AS pay_product_ids
    FROM feed_documents
),
feed_actions AS (
    SELECT *, epoch(t)::BIGINT AS s FROM feed_messages WHERE well_formed AND t IS NOT NULL
),
live_actions AS (
    SELECT * FROM feed_actions WHERE abs(epoch_us(received_at) - epoch_us(t)) <= 600000000
)
