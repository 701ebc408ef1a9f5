SELECT project_key, count(*) AS total_issues, count(*) FILTER (status.category = 'Done')
    AS done_issues,
       count(*) FILTER (status.category = 'In Progress') AS in_progress_issues,
       count(*) FILTER (issue_type = 'Bug') AS bug_count,
       count(*) FILTER (priority IN ('Highest', 'High')) AS urgent_count,
       sum(blocks_count)::BIGINT AS total_blocks, avg(age_days) AS avg_age_days,
       max(age_days) AS oldest_age_days,
       50 * done_issues / total_issues + IF(in_progress_issues > 0, 25, 0)
           + CASE WHEN avg_age_days < 30 THEN 25 WHEN avg_age_days < 60 THEN 15
                 WHEN avg_age_days < 90 THEN 10 ELSE 5 END AS health_score
FROM work_issues JOIN dim_issues USING (issue_id) GROUP BY project_key
