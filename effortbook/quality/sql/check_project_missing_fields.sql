SELECT project_id, project_key, coalesce(trim(project_name, ' '), '') = '' AS missing_name,
       coalesce(trim(category, ' '), '') = '' AS missing_category,
       coalesce(trim(tribe, ' '), '') = '' AS missing_tribe,
       coalesce(trim(financial_code, ' '), '') = '' AS missing_financial_code,
       coalesce(trim(it_domain, ' '), '') = '' AS missing_it_domain,
       coalesce(trim(business_line, ' '), '') = '' AS missing_business_line,
       missing_name::INT + missing_category::INT + missing_tribe::INT + missing_financial_code::INT
           + missing_it_domain::INT + missing_business_line::INT AS missing_count
FROM stage_projects WHERE category IS DISTINCT FROM 'Board' AND missing_count > 0
