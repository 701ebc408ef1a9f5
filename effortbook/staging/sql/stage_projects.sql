SELECT * EXCLUDE (today) FROM projects_by_run WHERE today = DATE '2026-06-30'
