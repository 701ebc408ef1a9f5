SELECT assignee.account_id AS assignee_id, max(assignee_name) AS assignee_name,
       count(*) AS stalled_issues,
       sum(points) AS stalled_points
FROM open_issues JOIN issue_points USING (issue_id)
ANTI JOIN (SELECT issue_id FROM fact_worklogs WHERE trx_date >= DATE '2026-06-16') USING (issue_id)
WHERE status.category = 'In Progress' AND points > 0 GROUP BY ALL
