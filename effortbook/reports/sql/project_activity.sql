SELECT project_id, project_name, max(trx_date) AS last_activity,
       coalesce(last_activity < DATE '2026-05-31', true) AS is_inactive,
       coalesce(sum(time_spent_seconds) FILTER (period = '2026-06'), 0) / 3600 AS hours_this_month
FROM current_projects LEFT JOIN fact_worklogs USING (project_id) GROUP BY project_id, project_name
