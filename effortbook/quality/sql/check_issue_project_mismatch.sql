SELECT issue_id, i.issue_key, i.project_id AS issue_project_id, f.project_id AS worklog_project_id,
       coalesce(sum(time_spent_seconds), 0) / 28800 AS person_days,
       IF(i.project_id IS NULL, 'no_project', 'mismatch') AS error_type
FROM worklog_facts_by_run f JOIN work_issues i USING (issue_id)
WHERE today = DATE '2026-03-01' AND period >= '2025-01'
  AND (i.project_id IS NULL OR i.project_id <> f.project_id)
GROUP BY ALL
