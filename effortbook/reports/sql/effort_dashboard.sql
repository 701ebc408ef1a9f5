WITH labelled AS (
    SELECT *,
           unnest(['total', 'period', 'it_domain', 'category', 'customer', 'product', 'tribe'])
               AS breakdown,
           unnest(['all', period, it_domain, category, customer, product, tribe]) AS member
    FROM distributed_efforts_2026 LEFT JOIN stage_projects USING (project_id)
    UNION ALL BY NAME SELECT 'total' AS breakdown, 'all' AS member
)
SELECT breakdown, member, coalesce(sum(raw_effort), 0) AS raw_effort,
       coalesce(sum(team_share), 0) AS team_share, coalesce(sum(distributed_effort), 0)
           AS distributed_effort,
       coalesce(sum(final_effort), 0) AS final_effort,
       coalesce(sum(capex_effort), 0) AS capex_effort,
       coalesce(sum(opex_effort), 0) AS opex_effort, count(DISTINCT project_id) AS projects
FROM labelled WHERE member IS NOT NULL GROUP BY ALL
