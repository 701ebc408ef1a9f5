SELECT issue_id, issue_key, project_key, issue_type, status.name AS status_name, assignee_name,
       age_days
FROM open_issues JOIN issue_points USING (issue_id)
WHERE issue_type IN ('Story', 'Task') AND points IS NULL
