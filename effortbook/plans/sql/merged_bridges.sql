WITH runs (run, run_date, loaded_before) AS (
    VALUES (1, DATE '2026-06-01', TIMESTAMP '2026-06-01'),
           (2, DATE '2026-06-02', TIMESTAMP '2026-06-02'),
           (3, DATE '2026-06-29', TIMESTAMP '2026-06-29'),
           (4, DATE '2026-06-30', TIMESTAMP '9999-01-01')
), seen AS (
    SELECT run, i.*, lower(issue_type) <> 'çalışan' AS is_work
    FROM runs JOIN issues i ON loaded_at < loaded_before
    QUALIFY row_number() OVER (PARTITION BY run, issue_id ORDER BY loaded_at DESC) = 1
), targets AS (
    SELECT * FROM seen WHERE is_work
    QUALIFY row_number() OVER (PARTITION BY run, issue_key ORDER BY issue_id DESC) = 1
), entries AS (
    SELECT e.run, 'map_issue_links' AS model, e.issue_id, place, MAP {
        'source_key': e.issue_key,
        'link_type': link.link_type,
        'direction': CASE WHEN link.outward_key IS NOT NULL THEN 'outward'
                          WHEN link.inward_key IS NOT NULL THEN 'inward' END,
        'target_key': coalesce(link.outward_key, link.inward_key),
        'target_issue_id': t.issue_id::TEXT,
        'target_status': t.status.category,
        'is_cross_project': ((e.is_work AND e.project_key <> t.project_key) IS TRUE)::TEXT,
        'is_active_blocker':
            ((link.link_type = 'Blocks' AND t.status.category <> 'Done') IS TRUE)::TEXT
    } AS cells
    FROM (SELECT *, unnest(links) AS link, generate_subscripts(links, 1) AS place FROM seen) e
    LEFT JOIN targets t
        ON t.run = e.run AND t.issue_key = coalesce(link.outward_key, link.inward_key)
    UNION ALL
    SELECT e.run, 'map_issue_subtasks', e.issue_id, place, MAP {
        'parent_key': e.issue_key,
        'subtask_key': entry.subtask_key,
        'subtask_status': entry.status_name,
        'subtask_issue_id': t.issue_id::TEXT,
        'assignee_id': t.assignee.account_id,
        'is_done': ((entry.status_name = 'Done') IS TRUE)::TEXT,
        'is_in_progress': ((t.status.category = 'In Progress') IS TRUE)::TEXT,
        'resolution_days': round((epoch_us(t.resolved) - epoch_us(t.created)) / 864e6)::BIGINT::TEXT
    }
    FROM (
        SELECT *, unnest(subtasks) AS entry, generate_subscripts(subtasks, 1) AS place FROM seen
    ) e
    LEFT JOIN targets t ON t.run = e.run AND t.issue_key = entry.subtask_key
), compared AS (
    SELECT run, model, issue_id, place, earlier.cells AS was, later.cells AS has
    FROM (SELECT * REPLACE (run + 1 AS run) FROM entries) earlier
    FULL JOIN entries later USING (run, model, issue_id, place)
)
SELECT run_date, model, issue_id, (place - 1)::INT AS position,
       CASE WHEN was IS NULL THEN 'inserted' WHEN has IS NULL THEN 'deleted'
            ELSE 'updated' END AS action,
       CASE WHEN was IS NOT NULL THEN list_aggregate(
           list_sort([name FOR name IN map_keys(has) IF was[name] IS DISTINCT FROM has[name]]),
           'string_agg', ','
       ) END AS changed_columns
FROM compared JOIN runs USING (run)
WHERE run > 1 AND was IS DISTINCT FROM has
