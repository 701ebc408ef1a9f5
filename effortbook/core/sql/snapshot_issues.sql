WITH offered AS (
    SELECT * FROM snapshot_runs JOIN work_issues_by_run USING (today)
    WHERE strftime(timezone('UTC', created), '%Y-%m') <= snapshot_period
)
SELECT snapshot_period, issue_id, is_period_locked, project_id, status.name AS status_name,
       assignee.account_id AS assignee_id, min(run) OVER same_row AS created_run, run AS updated_run
FROM offered
WHERE run = 1 OR (snapshot_period >= '2026-04' AND snapshot_period NOT IN (
    SELECT snapshot_period FROM offered WHERE run = 1 AND is_period_locked))
WINDOW same_row AS (PARTITION BY snapshot_period, issue_id)
QUALIFY run = max(run) OVER same_row
