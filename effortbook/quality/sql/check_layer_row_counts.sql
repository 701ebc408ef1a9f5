SELECT strftime(day, '%Y-%m') AS period, count(*) AS raw_rows,
       count(DISTINCT worklog_id) AS raw_ids,
       count(*) FILTER (is_current) AS staging_rows,
       count(*) FILTER (is_current AND day <= DATE '2026-06-30') AS core_rows,
       raw_rows - staging_rows AS raw_minus_staging, staging_rows - core_rows AS staging_minus_core,
       IF(raw_minus_staging <> 0, 'Raw vs Staging Mismatch', 'Staging vs Core Mismatch')
           AS mismatch_type
FROM (
    SELECT worklog_id, timezone('UTC', started)::DATE AS day,
           row_number() OVER (PARTITION BY worklog_id ORDER BY loaded_at DESC) = 1 AS is_current
    FROM worklogs
)
WHERE day >= DATE '2025-01-01' GROUP BY period HAVING raw_rows <> core_rows
