SELECT e.issue_id AS source_issue_id, (place - 1)::INT AS position, e.issue_key AS source_key,
       link.link_type,
       CASE WHEN link.outward_key IS NOT NULL THEN 'outward'
           WHEN link.inward_key IS NOT NULL THEN 'inward' END AS direction,
       coalesce(link.outward_key, link.inward_key) AS target_key, t.issue_id AS target_issue_id,
       t.status.category AS target_status,
       coalesce(s.project_key <> t.project_key, false) AS is_cross_project,
       coalesce(link.link_type = 'Blocks' AND t.status.category <> 'Done', false)
           AS is_active_blocker
FROM (SELECT *, unnest(links) AS link, generate_subscripts(links, 1) AS place FROM current_issues) e
LEFT JOIN work_issues s ON s.issue_id = e.issue_id
LEFT JOIN issues_by_key t ON t.issue_key = coalesce(link.outward_key, link.inward_key)
