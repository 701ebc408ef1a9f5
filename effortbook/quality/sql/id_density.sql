WITH ranges(table_name, min_id, max_id, used_ids) AS (
    SELECT 'issues', min(issue_id), max(issue_id), count(DISTINCT issue_id) FROM issues
    UNION ALL
    SELECT 'worklogs', min(worklog_id), max(worklog_id), count(DISTINCT worklog_id) FROM worklogs
)
SELECT *, coalesce(max_id - min_id + 1 - used_ids, 0) AS unused_ids,
       coalesce(100 * unused_ids / (max_id - min_id + 1), 0) AS gap_pct
FROM ranges
