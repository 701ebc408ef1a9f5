WITH details AS (
    SELECT worklog_id, trx_date, period, project_key, project_name, w.issue_key, w.issue_type,
           capex_opex, epic_name, author_name, team, unit, sourcing, hours, person_days
    FROM fact_worklogs w
    LEFT JOIN work_issues USING (issue_id) LEFT JOIN issue_hierarchy USING (issue_id)
)
SELECT 'all' AS selection, * FROM details
UNION ALL
SELECT 'project_quarter', * FROM details WHERE project_key = 'DESK' AND trx_date >= '2026-04-01'
UNION ALL
SELECT 'team_stories', * FROM details WHERE issue_type = 'Story' AND team = (
    SELECT team FROM details WHERE issue_type = 'Story' AND team <> ''
    GROUP BY team ORDER BY count(*) DESC, team LIMIT 1)
UNION ALL
SELECT 'person_month', * FROM details WHERE period = '2026-05' AND author_name = (
    SELECT author_name FROM details WHERE period = '2026-05' AND author_name <> ''
    GROUP BY author_name ORDER BY count(*) DESC, author_name LIMIT 1)
