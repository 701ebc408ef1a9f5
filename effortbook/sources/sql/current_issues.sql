SELECT * FROM issues
QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY loaded_at DESC) = 1
