SELECT today, worklog_id, timezone('UTC', started)::DATE AS trx_date,
       strftime(trx_date, '%Y-%m') AS period, issue_id, issue_type, project_id, category, tribe,
       time_spent_seconds
FROM worklogs_by_run
LEFT JOIN work_issues_by_run USING (today, issue_id)
LEFT JOIN projects_by_run USING (today, project_id)
WHERE trx_date <= today
