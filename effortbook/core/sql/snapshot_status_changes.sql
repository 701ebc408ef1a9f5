WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(loaded)), max(loaded), INTERVAL 1 MONTH))
        AS m
    FROM (SELECT timezone('UTC', loaded_at) AS loaded FROM issues)
), month_ends AS (
    SELECT m, issue_id, issue_key, status
    FROM months JOIN issues ON timezone('UTC', loaded_at) < m + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY m, issue_id ORDER BY loaded_at DESC) = 1
)
SELECT b.issue_id, strftime(b.m, '%Y-%m') AS period, b.issue_key, a.status.name AS old_status,
       b.status.name AS new_status,
       coalesce(a.status.category = 'Done' AND b.status.category <> 'Done', false) AS is_reopened
FROM month_ends a JOIN month_ends b ON b.issue_id = a.issue_id AND b.m = a.m + INTERVAL 1 MONTH
WHERE a.status.name <> b.status.name
