SELECT issue_id, p.project_id, issue_key, budget.budget_year,
       CASE status.category WHEN 'Done' THEN 'Completed' WHEN 'In Progress' THEN 'Active'
           ELSE 'Pending' END AS budget_status,
       budget.project_choice, IF(isnan(budget.person_days), NULL, budget.person_days)
           AS budget_person_days, tribe, customer
FROM current_issues LEFT JOIN stage_projects p ON p.project_name = budget.project_choice
WHERE issue_type = 'Budget'
