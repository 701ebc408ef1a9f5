SELECT *, assignee.display_name AS assignee_name,
       (DATE '2026-06-30' - timezone('UTC', created)::DATE)::INT AS age_days
FROM work_issues WHERE status.category <> 'Done'
