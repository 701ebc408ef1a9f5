WITH sums AS (
    SELECT project_id, project_name, customer, category, sum(final_effort) AS final_effort,
           sum(capex_effort) AS capex_effort, sum(opex_effort) AS opex_effort,
           sum(inhouse_effort) AS inhouse_effort, sum(outsource_effort) AS outsource_effort
    FROM distributed_efforts_2026 LEFT JOIN stage_projects USING (project_id)
    WHERE project_id IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (n), IF(n <= 20, n, NULL)::INT AS top_rank
FROM (SELECT *, row_number() OVER (ORDER BY round(final_effort, 6) DESC, project_id) AS n FROM sums)
