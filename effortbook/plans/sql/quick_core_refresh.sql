WITH owners AS (
    SELECT today, issue_key, project_key FROM work_issues_by_run
    QUALIFY issue_id = max(issue_id) OVER (PARTITION BY today, issue_key)
), watched AS (
    SELECT 'dim_projects' AS table_name, today, project_id::VARCHAR AS id,
           count(worklog_id)::VARCHAR AS state
    FROM projects_by_run
    LEFT JOIN (SELECT * FROM owners JOIN worklogs_by_run USING (today, issue_key))
        USING (today, project_key)
    GROUP BY ALL
    UNION ALL
    SELECT 'dim_users', a.today, a.account_id, count(worklog_id)::VARCHAR
    FROM (SELECT DISTINCT today, account_id FROM run_days JOIN accounts ON loaded_at < cutoff) a
    LEFT JOIN worklogs_by_run w ON w.today = a.today AND w.author.account_id = a.account_id
    GROUP BY ALL
    UNION ALL SELECT 'dim_issues', today, issue_id::VARCHAR, status.name FROM work_issues_by_run
    UNION ALL
    SELECT 'fact_worklogs', today, worklog_id::VARCHAR, time_spent_seconds::VARCHAR
    FROM worklog_facts_by_run
), compared AS (
    SELECT table_name, a.id AS old_id, b.id AS new_id, a.state IS DISTINCT FROM b.state AS differs
    FROM (SELECT * FROM watched WHERE today = DATE '2026-06-23') a
    FULL JOIN (SELECT * FROM watched WHERE today = DATE '2026-06-30') b USING (table_name, id)
)
SELECT table_name, count(old_id) AS rows_before, count(new_id) AS rows_after,
       count(new_id) FILTER (old_id IS NULL) AS inserted,
       count(old_id) FILTER (new_id IS NULL) AS deleted,
       count(*) FILTER (old_id = new_id AND differs) AS changed
FROM (SELECT unnest(['dim_projects', 'dim_users', 'dim_issues', 'fact_worklogs']) AS table_name)
LEFT JOIN compared USING (table_name)
GROUP BY ALL
