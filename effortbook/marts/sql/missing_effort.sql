WITH employees AS (
    SELECT DISTINCT author_id, author_name, team, upper_unit, exit_date
    FROM fact_worklogs WHERE trx_date >= DATE '2025-01-01' AND author_id IS NOT NULL
), daily AS (
    SELECT author_id, trx_date AS calendar_date, sum(time_spent_seconds) AS seconds
    FROM fact_worklogs GROUP BY ALL
)
SELECT author_id, author_name, calendar_date AS trx_date, period, team, upper_unit, expected_days,
       coalesce(seconds, 0) / 28800 AS actual_days, expected_days - actual_days AS missing_days,
       round(coalesce(seconds, 0) * 10000 / (28800 * expected_days)) / 100 AS entry_pct
FROM employees
JOIN dim_calendar ON calendar_date BETWEEN DATE '2025-01-01' AND least(exit_date, DATE '2026-06-30')
LEFT JOIN daily USING (author_id, calendar_date)
WHERE expected_days > 0 AND entry_pct < 100
