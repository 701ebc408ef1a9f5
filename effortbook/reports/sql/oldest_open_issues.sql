SELECT (row_number() OVER (ORDER BY created, issue_id))::INT AS position, issue_id, issue_key,
       project_key, priority, assignee_name, age_days
FROM open_issues QUALIFY position <= 20
