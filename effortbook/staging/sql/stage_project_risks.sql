SELECT item_id, fields ->> 'Title' AS project_code,
       coalesce(fields ->> '$.Project.LookupValue', fields ->> 'Project') AS project_name,
       fields ->> 'Risk' AS risk, fields ->> 'RiskStatus' AS risk_status,
       IF(json_exists(fields, '$.Owner.Email'),
          coalesce(nullif(fields ->> '$.Owner.Email', ''), fields ->> '$.Owner.Title'),
          coalesce(fields ->> '$.Owner.LookupValue', fields ->> 'Owner')) AS owner,
       modified
FROM current_list_items WHERE list_name = 'project_risks'
