WITH capacity AS (
    SELECT team, period, count(DISTINCT user_name) AS people, sum(expected_days) AS expected
    FROM dim_hr JOIN dim_calendar
        ON calendar_date >= coalesce(start_date, DATE '2025-01-01')
       AND calendar_date <= coalesce(exit_date, DATE '2026-06-30')
    GROUP BY ALL
), logged AS (
    SELECT h.team, period, sum(person_days) AS effort
    FROM fact_worklogs JOIN dim_hr h ON user_name = author_name GROUP BY ALL
)
SELECT team, period, coalesce(people, 0) AS headcount, coalesce(expected, 0) AS capacity_days,
       coalesce(effort, 0) AS logged_days,
       100 * logged_days / nullif(capacity_days, 0) AS utilization_pct
FROM capacity FULL JOIN logged USING (team, period)
WHERE team <> '' AND period >= '2025-01'
