SELECT account_id AS user_id, date_trunc('week', trx_date)::DATE AS week_start, display_name,
       coalesce(sum(time_spent_seconds), 0) / 3600 AS hours_logged
FROM fact_worklogs JOIN current_accounts ON account_id = author_id
WHERE trx_date >= DATE '2026-04-07' GROUP BY ALL
