SELECT (row_number() OVER (ORDER BY count(*) DESC, project_id))::INT AS position, project_id,
       last(project_key ORDER BY loaded_at, issue_id) AS project_key,
       last(project_name ORDER BY loaded_at, issue_id) AS project_name, count(*) AS issues
FROM current_issues ANTI JOIN projects USING (project_id)
WHERE project_id IS NOT NULL
GROUP BY project_id QUALIFY position <= 20
