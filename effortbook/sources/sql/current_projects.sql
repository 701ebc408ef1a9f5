SELECT * FROM projects
QUALIFY row_number() OVER (PARTITION BY project_id ORDER BY loaded_at DESC) = 1
