WITH tested(model, column_name, tests, keys) AS (
    SELECT 'stage_issues', 'issue_id', ['unique', 'not_null'], list(issue_id::VARCHAR)
    FROM stage_issues
    UNION ALL SELECT 'stage_issues', 'issue_key', ['unique', 'not_null'], list(issue_key)
    FROM stage_issues
    UNION ALL
    SELECT 'dim_projects', 'project_id', ['unique', 'not_null'], list(project_id::VARCHAR)
    FROM dim_projects
    UNION ALL SELECT 'dim_users', 'user_id', ['unique', 'not_null'], list(user_id) FROM dim_users
    UNION ALL
    SELECT 'fact_worklogs', 'worklog_id', ['unique', 'not_null'], list(worklog_id::VARCHAR)
    FROM fact_worklogs
    UNION ALL
    SELECT 'fact_project_budget', 'issue_id', ['unique', 'not_null'], list(issue_id::VARCHAR)
    FROM fact_project_budget
    UNION ALL SELECT 'effort_adjustments', 'period', ['not_null'], list(period)
    FROM adjustment_months
    UNION ALL
    SELECT 'effort_adjustments', 'project_id', ['not_null'], list(project_id::VARCHAR)
    FROM adjustment_months
    UNION ALL
    SELECT 'effort_adjustments', 'period,project_id', ['unique_combination'],
           list(concat(period, ',', project_id))
    FROM adjustment_months
), counts AS (
    SELECT model, column_name, key, count(*) AS n
    FROM (SELECT model, column_name, unnest(keys) AS key FROM tested)
    GROUP BY ALL
)
SELECT model, column_name, test_name,
       coalesce(sum(IF(test_name = 'not_null', IF(key IS NULL, n, 0),
           (key IS NOT NULL AND n > 1)::INT)), 0)
           ::BIGINT AS failures,
       IF(failures = 0, 'PASS', 'FAIL') AS status
FROM (SELECT model, column_name, unnest(tests) AS test_name FROM tested)
LEFT JOIN counts USING (model, column_name)
GROUP BY model, column_name, test_name
