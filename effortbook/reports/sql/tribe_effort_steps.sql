WITH booked AS (
    SELECT period, coalesce(w.tribe, 'N/A') AS tribe, coalesce(sum(person_days), 0) AS logged,
           coalesce(sum(person_days) FILTER (w.category = 'Board'), 0) AS team_effort,
           coalesce(sum(person_days) FILTER (w.category IS DISTINCT FROM 'Board'), 0) AS tribe_effort,
           coalesce(sum(person_days)
               FILTER (coalesce(subject_l1, subject_app, subject_itops) IS NOT NULL), 0)
               AS source_effort
    FROM fact_worklogs w LEFT JOIN stage_projects USING (project_id)
    WHERE period LIKE '2026-%' GROUP BY 1, 2
), charged AS (
    SELECT period, coalesce(p.tribe, 'N/A') AS tribe, sum(team_share) AS shared,
           sum(distributed_effort) AS received, sum(final_effort) AS computed,
           sum(final_adjusted) AS adjusted
    FROM distributed_efforts_2026 LEFT JOIN stage_projects p USING (project_id) GROUP BY 1, 2
)
SELECT booked.*, coalesce(shared, 0) AS team_share, coalesce(received, 0) AS distributed_effort,
       coalesce(computed, 0) AS final_effort, coalesce(adjusted, 0) AS final_adjusted,
       final_effort - logged AS net_gain
FROM booked LEFT JOIN charged USING (period, tribe)
