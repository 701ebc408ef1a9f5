WITH shares AS (
    SELECT project_id, author_id, coalesce(sum(time_spent_seconds), 0) AS seconds
    FROM fact_worklogs WHERE period = '2026-06' GROUP BY ALL
), sizes AS (
    SELECT project_id, count(*) AS total_issues,
           count(*) FILTER (status.category <> 'Done') AS open_issues
    FROM work_issues GROUP BY ALL
)
SELECT project_id, project_key, project_name, total_issues, open_issues,
       sum(seconds) / 3600 AS hours_this_month, count(author_id) AS people,
       100 * max(seconds) / nullif(sum(seconds), 0) AS busiest_person_pct
FROM shares JOIN current_projects USING (project_id) JOIN sizes USING (project_id)
GROUP BY ALL
