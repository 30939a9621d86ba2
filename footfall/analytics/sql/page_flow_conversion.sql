WITH flows AS (
    SELECT task_id, [x::BIGINT FOR x IN string_split(target_page_flow, ',') IF regexp_full_match(x, '\d{1,18}')] AS flow
    FROM valid_tasks
),
steps AS (
    SELECT task_id, flow, generate_subscripts(flow, 1)::INTEGER AS position FROM flows
),
ahead AS (
    SELECT task_id, list(page_id) OVER (PARTITION BY task_id, session_id ORDER BY s, page_id
                                        ROWS BETWEEN CURRENT ROW AND len(flow) FOLLOWING) AS pages
    FROM selected_actions JOIN flows USING (task_id)
    WHERE page_id IS NOT NULL AND len(flow) > 0
),
counted AS (
    SELECT task_id, position, flow[position] AS page_id,
           count(*) FILTER (pages[1:position] = flow[1:position]) AS path_count,
           CASE WHEN position > 1 THEN count(*) FILTER (pages[1:2] = flow[position - 1:position]) END AS hop_count
    FROM steps LEFT JOIN ahead USING (task_id)
    GROUP BY task_id, position, flow
)
SELECT *, path_count / nullif(lag(path_count) OVER (PARTITION BY task_id ORDER BY position), 0) AS conversion
FROM counted
