WITH entries AS (
    SELECT DISTINCT issue_id, loaded_at, status.category FROM issues WHERE status.category IS NOT NULL
), timed AS (
    SELECT e.issue_id, e.loaded_at, e.category,
           least(max(i.updated), '2026-06-30 00:00:00') AS moment
    FROM entries e JOIN issues i
      ON i.issue_id = e.issue_id AND i.loaded_at <= e.loaded_at AND i.status.category IS NOT NULL
    GROUP BY ALL
), spans AS (
    SELECT *, lag(category) OVER loads AS previous,
           (coalesce(lead(epoch_us(moment)) OVER loads, epoch_us(DATE '2026-06-30'))
               - epoch_us(moment)) / 864e8 AS held,
           bool_and(category = 'Done') OVER (PARTITION BY issue_id ORDER BY loaded_at DESC)
               AS stays_done
    FROM timed WINDOW loads AS (PARTITION BY issue_id ORDER BY loaded_at)
)
SELECT issue_id, project_id, issue_type,
       min(moment) FILTER (category = 'In Progress') AS started_at,
       min(moment) FILTER (stays_done) AS done_at,
       (epoch_us(done_at) - epoch_us(started_at)) / 864e8 AS cycle_days,
       coalesce(sum(held) FILTER (category = 'To Do'), 0) AS todo_days,
       coalesce(sum(held) FILTER (category = 'In Progress'), 0) AS in_progress_days,
       count(*) FILTER (category <> previous) AS transitions,
       count(*) FILTER (category <> previous AND previous = 'Done') AS reopenings
FROM work_issues LEFT JOIN spans USING (issue_id)
GROUP BY issue_id, project_id, issue_type
