WITH sources AS (
    SELECT period, pool, prefix, project_id AS source_project_id, sourcing, capex_opex,
           sum(raw_effort) AS source_effort
    FROM (
        SELECT *, unnest(['L1', 'App Management', 'ITOPS']) AS pool,
               unnest(['-100', '-300', '-500']) AS prefix,
               unnest([subject_l1, subject_app, subject_itops]) AS subject
        FROM pool_year_worklogs
    )
    WHERE subject IS NOT NULL AND NOT (pool = 'ITOPS' AND issue_type = 'User Support')
    GROUP BY ALL
)
SELECT period, pool, source_project_id, sourcing, capex_opex, project_id,
       prefix || project_id AS ledger_id, source_effort, weight,
       source_effort * weight AS distributed_effort
FROM sources JOIN pool_weights USING (period, pool)
