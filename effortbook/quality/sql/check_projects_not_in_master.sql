SELECT period, f.project_id, max(i.project_key) AS project_key, count(*) AS worklogs,
       coalesce(sum(person_days), 0) AS person_days, coalesce(sum(person_days), 0) * 8 AS hours
FROM fact_worklogs f LEFT JOIN work_issues i USING (issue_id)
WHERE period >= '2025-01' AND NOT EXISTS (SELECT 1 FROM projects p
    WHERE p.project_id = f.project_id)
GROUP BY period, f.project_id
