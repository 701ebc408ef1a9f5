WITH selected AS (
    SELECT selection, m.* FROM (VALUES ('all', DATE '2025-01-01'),
           ('quarter', DATE '2026-04-01')) s(selection, since)
    LEFT JOIN missing_effort m ON trx_date >= since
), labelled AS (
    SELECT *, unnest(['total', 'day', 'team', 'upper_unit', 'employee', 'team_period'])
        AS breakdown,
           unnest(['all', trx_date::VARCHAR, team, upper_unit, author_name, period || '/' || team])
               AS member
    FROM selected
)
SELECT selection, breakdown, member, coalesce(sum(expected_days), 0) AS expected_days,
       coalesce(sum(expected_days) FILTER (isodow(trx_date) <= 5), 0) AS weekday_expected,
       coalesce(sum(actual_days), 0) AS actual_days, coalesce(sum(missing_days), 0) AS missing_days,
       avg(entry_pct) AS avg_entry_pct, count(DISTINCT author_name) AS employees,
       count(DISTINCT author_name) FILTER (actual_days > 0) AS active_employees
FROM labelled WHERE member IS NOT NULL GROUP BY ALL
