SELECT issue_type, title, t.capex_opex, type_category,
       coalesce(lower(active) IN ('evet', 'yes'), false) AS is_active, count(*) AS worklogs,
       coalesce(sum(time_spent_seconds), 0) / 3600 AS total_hours
FROM fact_worklogs JOIN cost_classes t ON lower(title) = lower(issue_type) GROUP BY ALL
