SELECT user_id, full_name, team, unit, is_active, a.*,
       round(completed_issues * 10000 / nullif(assigned_issues, 0)) / 100 AS completion_pct, r.*,
       w.*
FROM stage_users,
LATERAL (
    SELECT count(*) AS assigned_issues, count(*) FILTER (status.category = 'Done')
        AS completed_issues,
           count(*) FILTER (status.category = 'In Progress') AS in_progress_issues,
           count(*) FILTER (status.category = 'To Do') AS todo_issues
    FROM work_issues WHERE assignee.account_id = user_id
) a,
LATERAL (SELECT count(*) AS reported_issues FROM work_issues WHERE reporter.account_id = user_id) r,
LATERAL (
    SELECT count(*) AS total_worklogs,
           round(coalesce(sum(time_spent_seconds), 0) / 36) / 100 AS total_hours
    FROM current_worklogs WHERE author.account_id = user_id
) w
