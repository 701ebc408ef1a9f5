SELECT snapshot_period, project_id, is_period_locked, tribe, open_closed, receives_l1,
       coalesce(size, 0) AS total_issues, created_run, updated_run
FROM snapshot_project_rows
LEFT JOIN (SELECT today, project_key, count(*) AS size FROM work_issues_by_run GROUP BY ALL)
    USING (today, project_key)
