SELECT * FROM issue_types QUALIFY type_id = max(type_id) OVER (PARTITION BY lower(title))
