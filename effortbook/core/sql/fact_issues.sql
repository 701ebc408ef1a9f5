WITH RECURSIVE seen AS (
    SELECT * FROM work_issues_by_run WHERE today IN (DATE '2026-06-01', DATE '2026-06-30')
), parents AS (
    SELECT * FROM seen QUALIFY issue_id = max(issue_id) OVER (PARTITION BY today, issue_key)
), chain AS (
    SELECT today, issue_id, 0 AS level, issue_id AS ancestor, issue_type, parent_key FROM seen
    UNION ALL
    SELECT c.today, c.issue_id, c.level + 1, p.issue_id, p.issue_type, p.parent_key
    FROM chain c JOIN parents p ON p.today = c.today AND p.issue_key = c.parent_key
    WHERE c.level < 5
), epics AS (
    SELECT today, issue_id, min_by(ancestor, level) AS epic_id
    FROM chain WHERE lower(issue_type) IN ('epic', 'epik') GROUP BY ALL
), logged AS (
    SELECT today, issue_id, count(*) AS entries, sum(time_spent_seconds) AS seconds
    FROM worklogs_by_run GROUP BY ALL
)
SELECT issue_id, strftime(timezone('UTC', created), '%Y-%m') AS period, updated,
       status.category AS status_category, coalesce(status.category = 'Done', false) AS is_done,
       tribe, epic_id, coalesce(entries, 0) AS total_worklogs,
       coalesce(seconds, 0)::BIGINT AS total_seconds,
       IF(today = DATE '2026-06-01', 1, 2) AS written_by_run
FROM seen
LEFT JOIN projects_by_run USING (today, project_id)
LEFT JOIN epics USING (today, issue_id)
LEFT JOIN logged USING (today, issue_id)
WHERE written_by_run = 1
   OR coalesce(updated > (SELECT max(updated) FROM seen WHERE today = DATE '2026-06-01'), true)
QUALIFY today = max(today) OVER (PARTITION BY issue_id)
