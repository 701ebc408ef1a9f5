SELECT coalesce(h.schedule_class, 'all') AS schedule_class, count(*) AS jobs,
       count(*) FILTER (lower(last_status) = 'failed') AS failed_jobs,
       count(*) FILTER (is_late) AS late_jobs, count(*) FILTER (is_long_running)
           AS long_running_jobs
FROM run_health_report h GROUP BY ROLLUP (h.schedule_class) HAVING count(*) > 0
