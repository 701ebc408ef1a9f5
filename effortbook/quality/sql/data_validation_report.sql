WITH figures AS (
    SELECT (SELECT count(DISTINCT (issue_id, issue_key)) FROM current_worklogs) AS issue_refs,
           (SELECT count(DISTINCT (issue_id, issue_key)) FROM orphan_worklogs) AS missing_refs,
           (SELECT count(*) FROM orphan_worklogs) AS orphans,
           (SELECT count(*) FROM current_issues) AS total_issues,
           (SELECT count(*) FROM current_issues ANTI JOIN projects USING (project_id)) AS homeless,
           (SELECT coalesce(max(issue_id) - min(issue_id) + 1, 0) FROM issues) AS issue_span,
           (SELECT coalesce(max(worklog_id) - min(worklog_id) + 1, 0) FROM worklogs)
               AS worklog_span,
           (SELECT count(*) FROM current_worklogs) AS total_worklogs
)
SELECT issue_refs, missing_refs, orphans AS orphan_worklogs,
       IF(issue_refs = 0, 100, 100 * (1 - missing_refs / issue_refs)) AS integrity_pct,
       total_issues,
       homeless AS issues_missing_project, issue_span - total_issues AS unused_issue_ids,
       worklog_span - total_worklogs AS unused_worklog_ids,
       IF(worklog_span = 0, 0, 100 * unused_worklog_ids / worklog_span) AS worklog_gap_pct,
       CASE WHEN missing_refs > 0 THEN 'FAIL' WHEN homeless > 0 OR worklog_gap_pct > 10
           THEN 'WARNING'
           ELSE 'PASS' END AS verdict
FROM figures
