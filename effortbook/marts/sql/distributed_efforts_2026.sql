WITH entries AS (
    SELECT n.period, n.project_id, 'base' AS row_kind, n.raw_effort, team_share, dev_effort,
           l1_effort AS support, l2_effort AS app, final_effort AS effort, capex_opex, sourcing
    FROM team_effort_normalization n JOIN fact_worklogs USING (worklog_id)
    UNION ALL BY NAME
    SELECT period, project_id, pool AS row_kind, distributed_effort, distributed_effort AS effort,
           IF(pool = 'L1', effort, 0) AS support, IF(pool = 'App Management', effort, 0) AS app,
           IF(pool = 'ITOPS', effort, 0) AS infra, capex_opex, sourcing
    FROM pool_allocation
    UNION ALL BY NAME
    SELECT period, project_id, 'user_support' AS row_kind, raw_effort, raw_effort AS effort,
           capex_opex, sourcing
    FROM pool_year_worklogs WHERE project_key = 'OPS' AND issue_type = 'User Support'
), sums AS (
    SELECT period, project_id, row_kind, coalesce(sum(raw_effort), 0) AS raw_effort,
           coalesce(sum(team_share), 0) AS team_share, coalesce(sum(dev_effort), 0) AS dev_effort,
           coalesce(sum(support), 0) AS support_effort, coalesce(sum(app), 0) AS app_effort,
           coalesce(sum(infra), 0) AS infra_effort,
           coalesce(sum(distributed_effort), 0) AS distributed_effort,
           coalesce(sum(effort), 0) AS final_effort,
           coalesce(sum(effort) FILTER (capex_opex = 'Capitalized'), 0) AS capex_effort,
           coalesce(sum(effort) FILTER (capex_opex = 'Expensed'), 0) AS opex_effort,
           coalesce(sum(effort) FILTER (sourcing = 'Inhouse'), 0) AS inhouse_effort,
           coalesce(sum(effort) FILTER (sourcing = 'Outsource'), 0) AS outsource_effort
    FROM entries GROUP BY ALL
)
SELECT s.*, amount IS NOT NULL AS has_adjustment, coalesce(amount, final_effort) AS final_adjusted
FROM sums s
LEFT JOIN effort_overrides o ON o.period = s.period AND o.project_id = s.project_id
    AND row_kind = 'base'
