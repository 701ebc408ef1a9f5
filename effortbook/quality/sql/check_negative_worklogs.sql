SELECT worklog_id, trx_date, issue_key, project_id, author_name, time_spent_seconds, person_days
FROM fact_worklogs WHERE time_spent_seconds < 0
