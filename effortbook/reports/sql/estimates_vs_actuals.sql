WITH logged AS (
    SELECT issue_id, sum(time_spent_seconds) AS actual FROM fact_worklogs GROUP BY ALL
), done AS (
    SELECT *, actual > 0 AND estimate_seconds > 0 AS compared, actual > 0 AND points > 0 AS pointed
    FROM work_issues JOIN issue_points USING (issue_id) LEFT JOIN logged USING (issue_id)
    WHERE status.category = 'Done'
)
SELECT project_id, issue_type, count(*) AS done_issues,
       count(*) FILTER (compared) AS compared_issues,
       coalesce(sum(estimate_seconds) FILTER (compared), 0) / 3600 AS estimated_hours,
       coalesce(sum(actual) FILTER (compared), 0) / 3600 AS actual_hours,
       count(*) FILTER (compared AND actual > estimate_seconds) AS overrun_issues,
       median(actual / estimate_seconds) FILTER (compared) AS median_ratio,
       sum(actual) FILTER (pointed) / 3600 / sum(points) FILTER (pointed) AS hours_per_point
FROM done GROUP BY ALL
