WITH recent AS (
    SELECT *, (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 AS duration,
           row_number() OVER (PARTITION BY job_name ORDER BY run_id DESC) AS age
    FROM job_runs QUALIFY age <= 5
)
SELECT job_name, status AS last_status, created_at AS last_run_at,
       min_by(duration, age) FILTER (duration IS NOT NULL) OVER job AS last_duration,
       avg(duration) OVER job AS avg_duration,
       coalesce(last_duration > 1.5 * avg_duration + 1e-9, false) AS is_long_running,
       count(*) FILTER (lower(status) = 'failed') OVER job AS recent_failures,
       CASE WHEN schedule LIKE '%@daily%' OR schedule LIKE '%0 0 *%' THEN 'daily'
           WHEN schedule LIKE '%@hourly%' OR schedule LIKE '%0 *%' THEN 'hourly' ELSE 'other'
       END AS schedule_class,
       coalesce((epoch(DATE '2026-06-30') - epoch(created_at)) / 3600
           > CASE schedule WHEN '@hourly' THEN 2 WHEN '@daily' THEN 24 WHEN '@weekly' THEN 168 END,
           false)
           AS is_late
FROM recent WINDOW job AS (PARTITION BY job_name)
QUALIFY age = 1
