WITH states AS (
    SELECT issue_id, calendar_date AS flow_date, project_id, status.category, due_date,
           coalesce(lower(issue_type) <> 'çalışan', false) AS counts
    FROM issues JOIN dim_calendar ON calendar_date >= timezone('UTC', loaded_at)::DATE
    QUALIFY row_number() OVER (PARTITION BY issue_id, calendar_date ORDER BY loaded_at DESC) = 1
)
SELECT s.project_id, s.flow_date, count(*) AS total_issues,
       count(*) FILTER (s.category = 'To Do') AS todo_issues,
       count(*) FILTER (s.category = 'In Progress') AS in_progress_issues,
       count(*) FILTER (s.category = 'Done') AS done_issues,
       count(*) FILTER (s.category <> 'Done' AND s.due_date < s.flow_date) AS overdue_issues,
       count(*) FILTER (eve.counts IS NOT TRUE OR eve.project_id IS DISTINCT FROM s.project_id)
           AS arrived_issues,
       count(*) FILTER (s.category = 'Done' AND eve.category IS DISTINCT FROM 'Done')
           AS finished_issues
FROM states s LEFT JOIN states eve ON eve.issue_id = s.issue_id AND eve.flow_date = s.flow_date - 1
WHERE s.counts
GROUP BY ALL
