SELECT * FROM current_issues WHERE lower(issue_type) <> 'çalışan'
