SELECT * FROM worklogs
QUALIFY row_number() OVER (PARTITION BY worklog_id ORDER BY loaded_at DESC) = 1
