SELECT * EXCLUDE (loaded_at) FROM delivered_properties
SEMI JOIN current_projects USING (project_id, loaded_at)
