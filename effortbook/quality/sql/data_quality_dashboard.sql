SELECT 'projects_without_name_or_key' AS check_name, count(*) AS offenders
FROM stage_projects WHERE project_name IS NULL OR project_key IS NULL
UNION ALL SELECT 'projects_without_customer', count(*) FROM stage_projects
WHERE coalesce(customer, '') = ''
UNION ALL SELECT 'projects_without_it_domain', count(*) FROM stage_projects
WHERE coalesce(it_domain, '') = ''
UNION ALL
SELECT 'projects_without_financial_code', count(*) FROM stage_projects
WHERE coalesce(financial_code, '') = ''
UNION ALL SELECT 'users_without_team', count(*) FROM stage_users WHERE coalesce(team, '') = ''
UNION ALL
SELECT 'users_without_team_or_name', count(*) FROM stage_users
WHERE team IS NULL OR display_name IS NULL
UNION ALL
SELECT 'users_without_manager', count(*) FROM stage_users
LEFT JOIN load_hr_records ON record_id = hr_record_id
WHERE coalesce(manager_director, '') = ''
UNION ALL SELECT 'worklogs_without_capex_opex', count(*) FROM fact_worklogs WHERE capex_opex IS NULL
UNION ALL
SELECT 'open_issues_without_worklogs', count(DISTINCT issue_key)
FROM work_issues ANTI JOIN fact_worklogs USING (issue_key)
WHERE status.category <> 'Done' AND is_subtask IS NOT TRUE
