SELECT r.today, i.* FROM run_days r JOIN issues i ON i.loaded_at < r.cutoff
QUALIFY row_number() OVER (PARTITION BY today, issue_id ORDER BY loaded_at DESC) = 1
    AND lower(issue_type) <> 'çalışan'
