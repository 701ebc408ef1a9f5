WITH offenders(check_name, severity) AS (
    SELECT 'check_project_missing_fields', 'Critical' FROM check_project_missing_fields
    UNION ALL SELECT 'check_project_duplicate_keys', 'Critical' FROM check_project_duplicate_keys
    UNION ALL SELECT 'check_negative_worklogs', 'Critical' FROM check_negative_worklogs
    UNION ALL SELECT 'check_layer_row_counts', 'Critical' FROM check_layer_row_counts
    UNION ALL SELECT 'check_projects_not_in_master', 'High' FROM check_projects_not_in_master
    UNION ALL SELECT 'check_effort_components', 'High' FROM check_effort_components
    UNION ALL SELECT 'check_issue_project_mismatch', 'High' FROM check_issue_project_mismatch
    UNION ALL SELECT 'check_freshness', severity FROM check_freshness WHERE stale_reason IS NOT NULL
)
SELECT check_name, severity, count(*) AS error_count, 'FAIL - ' || upper(severity) AS status
FROM offenders GROUP BY ALL
