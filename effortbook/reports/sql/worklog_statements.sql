WITH oldest AS (
    SELECT issue_id, assignee.account_id FROM oldest_open_issues JOIN work_issues USING (issue_id)
), found AS (
    SELECT 'issue' AS kind, issue_id::VARCHAR AS lookup_value, *
    FROM fact_worklogs WHERE issue_id IN (SELECT issue_id FROM oldest)
    UNION ALL
    SELECT 'author', author_id, *
    FROM fact_worklogs WHERE author_id IN (SELECT account_id FROM oldest)
)
SELECT kind, lookup_value, worklog_id, trx_date, issue_id, issue_key, project_id, author_id,
       author_name, time_spent_seconds,
       (sum(coalesce(time_spent_seconds, 0))
           OVER (PARTITION BY kind, lookup_value ORDER BY trx_date, worklog_id))::BIGINT
           AS running_seconds
FROM found
