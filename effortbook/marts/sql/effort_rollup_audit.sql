SELECT period, tribe, grouping(project_id) = 1 AS is_subtotal, project_id, count(*) AS worklogs,
       sum(raw_effort) AS raw_effort, sum(l1_effort + l2_effort) AS support_effort,
       sum(base_effort) AS base_effort, sum(team_share) AS team_share,
       sum(dev_effort) AS dev_effort,
       sum(final_effort) AS final_effort
FROM team_effort_normalization
GROUP BY period, tribe, ROLLUP (project_id)
