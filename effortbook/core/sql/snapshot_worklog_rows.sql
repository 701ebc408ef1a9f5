WITH offered AS (
    SELECT r.run, r.snapshot_period, r.is_period_locked, f.*
    FROM snapshot_runs r JOIN worklog_facts_by_run f ON f.today = r.today
        AND f.period = r.snapshot_period
), written AS (
    SELECT *, min(run) OVER same_row AS created_run, run AS updated_run FROM offered
    WHERE run = 1
       OR snapshot_period NOT IN (SELECT snapshot_period FROM offered
           WHERE run = 1 AND is_period_locked)
    WINDOW same_row AS (PARTITION BY snapshot_period, worklog_id)
    QUALIFY run = max(run) OVER same_row
)
SELECT * FROM written
WHERE is_period_locked
   OR worklog_id IN (SELECT worklog_id FROM worklog_facts_by_run WHERE today = DATE '2026-06-30')
