SELECT (SELECT count(*) FROM current_projects) AS total_projects,
       (SELECT count(*) FROM work_issues WHERE resolution IS NULL) AS open_issues,
       (SELECT coalesce(sum(person_days), 0) FROM fact_worklogs WHERE period = '2026-06')
           AS person_days_this_month,
       (SELECT max(loaded_at) FROM worklogs) AS last_refresh
