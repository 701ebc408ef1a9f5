WITH entries AS (
    SELECT timezone('UTC', created)::DATE AS day, issue_id, status.category
    FROM work_issues WHERE is_subtask IS NOT TRUE AND issue_type <> 'Epic'
    UNION ALL BY NAME SELECT trx_date AS day, issue_key, time_spent_seconds FROM fact_worklogs
)
SELECT strftime(day, '%Y-%m') AS period, count(issue_id) AS issues_created,
       count(*) FILTER (category = 'Done') AS issues_resolved,
       issues_created - issues_resolved AS backlog_delta,
       coalesce(sum(time_spent_seconds), 0) / 3600 AS hours_logged,
       count(DISTINCT issue_key) AS issues_worked
FROM entries WHERE day >= DATE '2025-06-30' GROUP BY period
