WITH offered AS (SELECT * FROM snapshot_runs JOIN projects_by_run USING (today))
SELECT *, min(run) OVER same_row AS created_run, run AS updated_run
FROM offered
WHERE run = 1
   OR snapshot_period NOT IN (SELECT snapshot_period FROM offered
       WHERE run = 1 AND is_period_locked)
WINDOW same_row AS (PARTITION BY snapshot_period, project_id)
QUALIFY run = max(run) OVER same_row
