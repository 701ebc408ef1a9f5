SELECT project_id, p.project_key, project_type, p.project_name, p.category, customer, it_domain,
       product,
       business_line, financial_code, open_closed, p.tribe, total_issues, completed_issues,
       in_progress_issues, todo_issues, completion_pct, total_hours, loaded_at AS last_load
FROM dim_projects JOIN stage_projects p USING (project_id) JOIN current_projects USING (project_id)
