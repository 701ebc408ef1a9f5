SELECT p.project_id, p.project_key, p.tribe, i.*,
       coalesce(round(completed_issues * 10000 / nullif(total_issues, 0)) / 100, 0)
           AS completion_pct,
       w.*
FROM stage_projects p,
LATERAL (
    SELECT count(*) AS total_issues, count(*) FILTER (status.category = 'Done') AS completed_issues,
           count(*) FILTER (status.category = 'In Progress') AS in_progress_issues,
           count(*) FILTER (status.category = 'To Do') AS todo_issues,
           count(DISTINCT assignee.account_id) AS unique_assignees,
           count(DISTINCT reporter.account_id) AS unique_reporters,
           min(created) AS first_created, max(updated) AS last_updated
    FROM work_issues WHERE project_key = p.project_key
) i,
LATERAL (
    SELECT count(*) AS total_worklogs,
           round(coalesce(sum(time_spent_seconds), 0) / 36) / 100 AS total_hours
    FROM current_worklogs JOIN issues_by_key k USING (issue_key) WHERE k.project_key = p.project_key
) w
