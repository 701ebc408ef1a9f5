SELECT * FROM work_issues QUALIFY issue_id = max(issue_id) OVER (PARTITION BY issue_key)
