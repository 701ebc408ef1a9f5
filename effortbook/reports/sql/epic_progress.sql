WITH labelled AS (
    SELECT 'epic' AS breakdown, * FROM work_issues JOIN issue_hierarchy USING (issue_id)
    WHERE epic_id IS NOT NULL
    UNION ALL BY NAME SELECT 'status' AS breakdown, status.name AS status_name, * FROM work_issues
)
SELECT breakdown, project_key, epic_id, status_name, count(*) AS total_issues,
       count(*) FILTER (status.category = 'Done') AS done_issues,
       round(done_issues * 1000 / total_issues) / 10 AS completion_pct
FROM labelled WHERE is_subtask IS NOT TRUE GROUP BY breakdown, project_key, epic_id, status_name
