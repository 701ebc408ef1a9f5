SELECT * FROM (
    SELECT unnest([
               IF(project_name IS NULL OR project_key IS NULL, 'projects_without_name_or_key', NULL),
               IF(coalesce(customer, '') = '', 'projects_without_customer', NULL),
               IF(coalesce(it_domain, '') = '', 'projects_without_it_domain', NULL),
               IF(coalesce(financial_code, '') = '', 'projects_without_financial_code', NULL)
           ]) AS check_name,
           project_id, NULL AS user_id, project_key, project_name, NULL AS display_name,
           NULL AS email, NULL AS is_active, NULL AS hr_record_id
    FROM stage_projects
    UNION ALL
    SELECT unnest([
               IF(coalesce(u.team, '') = '', 'users_without_team', NULL),
               IF(u.team IS NULL OR display_name IS NULL, 'users_without_team_or_name', NULL),
               IF(coalesce(manager_director, '') = '', 'users_without_manager', NULL)
           ]),
           NULL, user_id, NULL, NULL, display_name, u.email, u.is_active, hr_record_id
    FROM stage_users u LEFT JOIN load_hr_records ON record_id = hr_record_id
)
WHERE check_name IS NOT NULL
