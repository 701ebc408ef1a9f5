WITH delivered AS (
    SELECT 'worklogs' AS table_name, worklog_id::VARCHAR AS id, loaded_at,
           to_json(struct_update(t, loaded_at := 0))::VARCHAR AS content FROM worklogs t
    UNION ALL
    SELECT 'issues', issue_id, loaded_at, to_json(struct_update(t, loaded_at := 0)) FROM issues t
    UNION ALL
    SELECT 'projects', project_id, loaded_at, to_json(struct_update(t, loaded_at := 0))
    FROM projects t
    UNION ALL
    SELECT 'accounts', account_id, loaded_at, to_json(struct_update(t, loaded_at := 0))
    FROM accounts t
    UNION ALL
    SELECT 'list_items', item_id, loaded_at, to_json(struct_update(t, loaded_at := 0))
    FROM list_items t
), compared AS (
    SELECT table_name, timezone('UTC', loaded_at)::DATE AS load_date, count(*) AS times,
           content = lag(content) OVER (PARTITION BY table_name, id ORDER BY loaded_at) AS is_same
    FROM delivered GROUP BY table_name, id, loaded_at, content
)
SELECT table_name, load_date, sum(times)::BIGINT AS delivered, sum(times - 1)::BIGINT AS copies,
       count(*) FILTER (is_same IS NULL) AS inserted, count(*) FILTER (NOT is_same) AS changed,
       count(*) FILTER (is_same) AS unchanged,
       (sum(inserted) OVER (PARTITION BY table_name ORDER BY load_date))::BIGINT AS stored_rows
FROM compared GROUP BY table_name, load_date
