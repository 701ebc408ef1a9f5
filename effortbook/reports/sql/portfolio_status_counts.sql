WITH labelled AS (
    SELECT project_id, p.project_key, open_closed, completion_pct,
           unnest(['total', 'status', 'it_domain']) AS breakdown,
           coalesce(unnest(['all', open_closed, it_domain]), 'Unknown') AS member
    FROM dim_projects JOIN stage_projects p USING (project_id)
    UNION ALL BY NAME SELECT 'total' AS breakdown, 'all' AS member
)
SELECT breakdown, member, count(project_id) AS projects,
       count(DISTINCT project_key) AS project_keys,
       count(DISTINCT project_key) FILTER (open_closed = 'open') AS open_keys,
       avg(completion_pct) AS avg_completion_pct
FROM labelled GROUP BY ALL
