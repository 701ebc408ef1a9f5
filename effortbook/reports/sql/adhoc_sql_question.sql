SELECT p.tribe, it_domain, count(DISTINCT author_id) AS people,
       sum(time_spent_seconds) / 3600 AS hours
FROM fact_worklogs JOIN stage_projects p USING (project_id) WHERE capex_opex = 'Capitalized'
GROUP BY ALL ORDER BY 4 DESC, 1, 2 LIMIT 50
