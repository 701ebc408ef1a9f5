SELECT project_id, count(*) AS done_issues, count(*) - count(points) AS unpointed_issues,
       coalesce(sum(points), 0) AS total_points, total_points / 8 AS points_per_week
FROM work_issues JOIN issue_points USING (issue_id)
WHERE status.category = 'Done'
  AND timezone('UTC', resolved)::DATE BETWEEN DATE '2026-05-04' AND DATE '2026-06-28'
GROUP BY project_id
