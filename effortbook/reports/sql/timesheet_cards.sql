SELECT count(*) AS short_days, coalesce(sum(expected_days), 0) AS expected_days,
       coalesce(sum(expected_days) FILTER (isodow(trx_date) <= 5), 0) AS weekday_expected,
       coalesce(sum(actual_days), 0) AS actual_days, coalesce(sum(missing_days), 0) AS missing_days,
       avg(entry_pct) AS avg_entry_pct, count(DISTINCT author_name) AS employees,
       count(DISTINCT author_name) FILTER (actual_days > 0) AS active_employees
FROM missing_effort
