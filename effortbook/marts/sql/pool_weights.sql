WITH flags AS (
    SELECT project_id, unnest(['L1', 'App Management', 'ITOPS']) AS pool,
           unnest([receives_l1, receives_app, receives_itops]) AS receives
    FROM stage_projects
)
SELECT *, sum(dev_effort) OVER (PARTITION BY period, pool) AS pool_total,
       IF(abs(pool_total) > 1e-9, dev_effort / pool_total, NULL) AS weight
FROM (
    SELECT period, pool, project_id, sum(dev_effort) AS dev_effort
    FROM team_effort_normalization JOIN flags USING (project_id)
    WHERE lower(receives) = 'yes' GROUP BY ALL
)
