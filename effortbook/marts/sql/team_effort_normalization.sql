WITH parts AS (
    SELECT *, IF(issue_type = 'Operation & L1 Support', raw_effort, 0) AS l1_effort,
           IF(issue_type = 'Second Level Support (L2)', raw_effort, 0) AS l2_effort,
           IF(category = 'Board', 0, raw_effort - l1_effort - l2_effort) AS base_effort
    FROM pool_year_worklogs
), tribes AS (
    SELECT period, tribe, sum(IF(category = 'Board', raw_effort, 0)) AS shared,
           sum(IF(is_source, 0, base_effort)) AS base
    FROM parts GROUP BY ALL
)
SELECT worklog_id, period, tribe, project_id, raw_effort, l1_effort, l2_effort, base_effort,
       IF(abs(base) > 1e-9, shared * base_effort / base, 0) AS team_share,
       base_effort + team_share AS dev_effort, dev_effort + l1_effort + l2_effort AS final_effort
FROM parts JOIN tribes USING (period, tribe)
WHERE NOT is_source
