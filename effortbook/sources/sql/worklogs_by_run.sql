SELECT r.today, w.* FROM run_days r JOIN worklogs w ON w.loaded_at < r.cutoff
QUALIFY row_number() OVER (PARTITION BY today, worklog_id ORDER BY loaded_at DESC) = 1
