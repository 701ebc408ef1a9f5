SELECT w.worklog_id, strftime(trx_date, '%Y-%m') AS period, trx_date, w.issue_id,
       coalesce(w.issue_key, i.issue_key) AS issue_key, i.issue_type, d.capex_opex, d.epic_id,
       i.project_id, p.category, p.tribe, p.customer, w.author.account_id AS author_id,
       w.author.display_name AS author_name, u.team, u.unit, h.sourcing, h.upper_unit, h.exit_date,
       time_spent_seconds, round(time_spent_seconds / 36) / 100 AS hours,
       time_spent_seconds / 28800 AS person_days
FROM (SELECT *, timezone('UTC', started)::DATE AS trx_date FROM current_worklogs) w
LEFT JOIN work_issues i ON i.issue_id = w.issue_id
LEFT JOIN dim_issues d ON d.issue_id = w.issue_id
LEFT JOIN stage_projects p ON p.project_id = i.project_id
LEFT JOIN stage_users u ON u.user_id = w.author.account_id
LEFT JOIN dim_hr h ON h.user_name = w.author.display_name
WHERE trx_date <= DATE '2026-06-30'
