SELECT issue_id, issue_key, project_id, status.name AS status_name, epic_id, capex_opex,
       type_category,
       coalesce(len(links), 0) AS total_links,
       coalesce(len([1 FOR l IN links IF l.link_type = 'Blocks']), 0) AS blocks_count,
       coalesce(len([1 FOR l IN links IF l.link_type = 'Duplicate']), 0) AS duplicates_count,
       coalesce(len([1 FOR l IN links IF l.link_type = 'Relates']), 0) AS relates_count,
       coalesce(len(subtasks), 0) AS total_subtasks,
       coalesce(len([1 FOR s IN subtasks IF s.status_name = 'Done']), 0) AS completed_subtasks,
       coalesce(len([1 FOR s IN subtasks IF s.status_name <> 'Done']), 0) AS open_subtasks,
       round(completed_subtasks * 10000 / nullif(total_subtasks, 0)) / 100
           AS subtask_completion_pct,
       (epoch_us(DATE '2026-06-30') - epoch_us(created)) / 864e8 AS age_days,
       (epoch_us(resolved) - epoch_us(created)) / 864e8 AS resolution_days,
       coalesce(due_date < DATE '2026-06-30' AND status.category <> 'Done', false) AS is_overdue
FROM work_issues
JOIN issue_hierarchy USING (issue_id)
LEFT JOIN cost_classes ON lower(title) = lower(issue_type)
