WITH ages(table_name, threshold_days, severity, row_count, last_transaction, last_load) AS (
    SELECT 'fact_worklogs', 2, 'Critical', count(*), max(trx_date),
           (SELECT max(loaded_at) FROM worklogs)
    FROM fact_worklogs
    UNION ALL
    SELECT 'dim_issues', 2, 'Critical', count(*), NULL, (SELECT max(loaded_at) FROM issues)
    FROM dim_issues
    UNION ALL
    SELECT 'dim_projects', 7, 'Warning', count(*), NULL, (SELECT max(loaded_at) FROM projects)
    FROM dim_projects
    UNION ALL
    SELECT 'distributed_efforts_2026', 31, 'Warning', count(*), (max(period) || '-01')::DATE, NULL
    FROM distributed_efforts_2026
)
SELECT *, (DATE '2026-06-30' - last_transaction)::INT AS days_since_transaction,
       (epoch_us(DATE '2026-06-30') - epoch_us(last_load)) / 864e8 AS days_since_load,
       CASE WHEN days_since_transaction > threshold_days THEN 'transaction_date'
           WHEN days_since_load > threshold_days THEN 'load_date' END AS stale_reason
FROM ages
