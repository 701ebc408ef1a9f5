WITH planned AS (
    SELECT project_id, budget_year, count(*) AS requests, sum(budget_person_days) AS granted
    FROM fact_project_budget GROUP BY ALL
), spent AS (
    SELECT project_id, period[:4]::INT AS budget_year, sum(final_effort) AS effort
    FROM distributed_efforts_all GROUP BY ALL
)
SELECT project_id, budget_year, coalesce(requests, 0) AS budgets,
       coalesce(granted, 0) AS budget_days,
       coalesce(effort, 0) AS actual_days, 100 * actual_days / nullif(budget_days, 0) AS used_pct,
       CASE WHEN budget_days = 0 THEN 'unbudgeted' WHEN actual_days > budget_days + 1e-9 THEN 'over'
           ELSE 'within' END AS status
FROM planned FULL JOIN spent USING (project_id, budget_year)
WHERE project_id IS NOT NULL AND budget_year IN (2025, 2026)
