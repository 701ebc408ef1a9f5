SELECT worklog_id, issue_id,
       IF(w.issue_key <> '', w.issue_key, coalesce(i.issue_key, w.issue_key)) AS issue_key,
       CASE WHEN w.issue_key <> '' THEN 'kept' WHEN i.issue_key IS NULL THEN 'unresolved'
           ELSE 'repaired' END AS outcome
FROM current_worklogs w LEFT JOIN current_issues i USING (issue_id)
