SELECT issue_id, issue_key, project_key, issue_type, assignee_name, age_days
FROM open_issues ANTI JOIN fact_worklogs USING (issue_key)
WHERE is_subtask IS NOT TRUE AND issue_type <> 'Epic' AND age_days > 7
