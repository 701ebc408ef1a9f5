SELECT 'Duplicate project_id' AS error_type, project_id, c.project_key, c.project_name,
       count(*) AS duplicate_count
FROM current_projects c JOIN projects USING (project_id, loaded_at) GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'Duplicate project_key', project_id, project_key, project_name,
       count(project_key) OVER (PARTITION BY project_key) AS holders
FROM current_projects QUALIFY holders > 1
