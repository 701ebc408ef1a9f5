WITH sources AS (
    SELECT period, sourcing, capex_opex, project_id AS source_project_id,
           sum(raw_effort) AS source_effort
    FROM pool_year_worklogs WHERE subject_itops IS NOT NULL AND issue_type <> 'User Support'
    GROUP BY ALL
), receivers AS (
    SELECT n.period, sourcing, capex_opex, n.project_id, sum(dev_effort) AS own,
           sum(sum(dev_effort)) OVER (PARTITION BY n.period, sourcing, capex_opex) AS cell
    FROM team_effort_normalization n
    JOIN stage_projects USING (project_id) JOIN fact_worklogs USING (worklog_id)
    WHERE lower(receives_itops) = 'yes' GROUP BY n.period, sourcing, capex_opex, n.project_id
)
SELECT period, sourcing, capex_opex, source_project_id, project_id, source_effort,
       IF(abs(cell) > 1e-9, own / cell, NULL) AS weight,
       source_effort * weight AS distributed_effort
FROM sources JOIN receivers USING (period, sourcing, capex_opex)
