SELECT f.* REPLACE (coalesce(f.tribe, 'N/A') AS tribe), coalesce(person_days, 0) AS raw_effort,
       project_key, subject_l1, subject_app, subject_itops,
       coalesce(subject_l1, subject_app, subject_itops) IS NOT NULL AS is_source
FROM fact_worklogs f LEFT JOIN stage_projects USING (project_id)
WHERE year(trx_date) = 2026
