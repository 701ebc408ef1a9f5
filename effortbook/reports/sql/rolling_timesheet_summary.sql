SELECT scope, IF(scope = 'team', m.team, NULL) AS team, window_days, calendar_date AS end_date,
       count(*) AS short_days, sum(m.expected_days) AS expected_days,
       sum(actual_days) AS actual_days, sum(missing_days) AS missing_days,
       avg(entry_pct) AS avg_entry_pct, count(DISTINCT author_name) AS employees,
       count(DISTINCT author_name) FILTER (actual_days > 0) AS active_employees
FROM (SELECT calendar_date, unnest([7, 30]) AS window_days FROM dim_calendar)
JOIN missing_effort m ON trx_date BETWEEN calendar_date - (window_days - 1) AND calendar_date,
     (VALUES ('team'), ('company')) scopes(scope)
GROUP BY 1, 2, 3, 4
