WITH entries AS (
    SELECT period, project_id, issue_type, coalesce(person_days, 0) AS days,
           CASE WHEN project_key = 'OPS' AND issue_type <> 'User Support' THEN 'ops_other'
               WHEN project_key = 'OPS' AND period >= '2025-08' THEN 'ops_support'
               ELSE 'main' END AS row_kind,
           IF(row_kind = 'main', lower(sourcing), 'inhouse') AS source,
           IF(row_kind = 'main' OR period < '2025-07', lower(capex_opex), 'expensed') AS class
    FROM fact_worklogs LEFT JOIN stage_projects USING (project_id)
    WHERE year(trx_date) = 2025 AND (period >= '2025-07'
       OR period IN (SELECT period_code FROM calc_periods WHERE lock_flag = 'Evet'))
)
SELECT period, project_id, row_kind, sum(days) AS logged,
       sum(IF(issue_type = 'Operation & L1 Support', days, 0)) AS l1_typed,
       sum(IF(issue_type = 'Second Level Support (L2)', days, 0)) AS l2_typed,
       sum(IF(issue_type = 'User Support', days, 0)) AS user_support,
       sum(IF(issue_type IN ('Administrative Activities', 'Day Off', 'External Education',
           'Internal Education', 'Orientation', 'Information Security Support', 'SQL Support',
           'System Support'), days, 0)) AS excluded,
       sum(IF(source = 'outsource', days, 0)) AS outsourced,
       IF(abs(logged) > 1e-9, sum(IF(class = 'capitalized', days, 0)) / logged, 0) AS capex_weight,
       IF(abs(logged) > 1e-9, sum(IF(class = 'expensed', days, 0)) / logged, 0) AS opex_weight
FROM entries GROUP BY period, project_id, row_kind
