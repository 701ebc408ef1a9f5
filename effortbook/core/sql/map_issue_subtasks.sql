SELECT e.issue_id AS parent_issue_id, (place - 1)::INT AS position, e.issue_key AS parent_key,
       entry.subtask_key, entry.status_name AS subtask_status, s.issue_id AS subtask_issue_id,
       s.assignee.account_id AS assignee_id, coalesce(entry.status_name = 'Done', false) AS is_done,
       coalesce(s.status.category = 'In Progress', false) AS is_in_progress,
       round((epoch_us(s.resolved) - epoch_us(s.created)) / 864e6) / 100 AS resolution_days
FROM (
    SELECT *, unnest(subtasks) AS entry, generate_subscripts(subtasks, 1) AS place
    FROM current_issues
) e
LEFT JOIN issues_by_key s ON s.issue_key = entry.subtask_key
