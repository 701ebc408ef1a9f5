SELECT project_id, p.project_key, project_name, customer, it_domain, p.tribe, open_closed,
       CASE WHEN completion_pct >= 80 THEN 'On Track' WHEN completion_pct >= 50 THEN 'At Risk'
           ELSE 'Behind Schedule' END AS project_health,
       total_issues, completed_issues, completion_pct, total_hours,
       total_hours / nullif(total_issues, 0) AS hours_per_issue,
       total_hours / nullif(completed_issues, 0) AS hours_per_completed_issue
FROM dim_projects JOIN stage_projects p USING (project_id)
