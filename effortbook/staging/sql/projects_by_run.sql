WITH seen AS (
    SELECT r.today, p.* FROM run_days r JOIN projects p ON p.loaded_at < r.cutoff
    QUALIFY row_number() OVER (PARTITION BY today, project_id ORDER BY loaded_at DESC) = 1
), attributes AS (
    SELECT project_id, loaded_at, map(list(property_name), list(parsed_value)) AS a
    FROM (
        SELECT project_id, loaded_at, property_name, max(parsed_value) AS parsed_value
        FROM delivered_properties GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT today, project_id, project_key, project_name, category, a['Tribe'] AS tribe,
       a['Customer'] AS customer, a['Product'] AS product, a['Product Group'] AS product_group,
       a['Business Line'] AS business_line, a['IT Domain'] AS it_domain, a['Hosting'] AS hosting,
       a['Financial Code'] AS financial_code,
       a['Financial Report Display'] AS financial_report_display, a['ID'] AS portfolio_id,
       a['Open.Closed'] AS open_closed, a['DevOps.ProjectSelectedDeploymentApps']
           AS deployment_apps,
       a['L1 Distribution Effort'] AS receives_l1, a['L2 Distribution Effort'] AS receives_l2,
       a['Application Management Distribution Effort'] AS receives_app,
       a['ITOPS Distribution Effort'] AS receives_itops,
       a['Information Security Distribution Effort'] AS receives_infosec,
       a['Subject to L1 Distribution'] AS subject_l1,
       a['Subject to App Management Distribution'] AS subject_app,
       a['Subject to ITOPS Distribution'] AS subject_itops
FROM seen LEFT JOIN attributes USING (project_id, loaded_at)
