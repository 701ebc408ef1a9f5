-- The portfolio properties of every delivery of a project.
WITH entries AS (
    SELECT project_id, loaded_at, entry.prop_key, entry.prop_value,
           regexp_replace(entry.prop_key, '^pp-', '') AS bare,
           coalesce(lower(trim(entry.prop_value, ' ')), '') AS word,
           json_extract(try_cast(entry.prop_value AS JSON), '$.*')[1] AS first_member
    FROM (SELECT *, unnest(properties) AS entry, generate_subscripts(properties, 1) AS place
        FROM projects)
    QUALIFY row_number() OVER (PARTITION BY project_id, loaded_at,
        entry.prop_key ORDER BY place DESC) = 1
)
SELECT project_id, loaded_at, prop_key,
       CASE WHEN lower(bare) IN ('businessline', 'business line') THEN 'Business Line'
           WHEN lower(bare) IN ('it_domain', 'it domain', 'itdomain') THEN 'IT Domain'
           WHEN lower(bare) IN ('productgroup', 'product group') THEN 'Product Group'
           WHEN lower(bare) = 'customer' THEN 'Customer' WHEN lower(bare) = 'hosting' THEN 'Hosting'
           WHEN lower(bare) = 'id' THEN 'ID' ELSE bare
       END AS property_name,
       IF(prop_key LIKE 'pp-%', 'portfolio', 'other') AS property_category,
       CASE WHEN word IN ('', 'null', '[]') THEN NULL WHEN word IN ('true', 'false') THEN word
           WHEN json_type(first_member) = 'VARCHAR' THEN first_member ->> '$' ELSE prop_value
       END AS parsed_value,
       word IN ('', 'null', '[]') AS is_null_value, word IN ('true', 'false') AS is_boolean_value
FROM entries
WHERE property_name IN (
    'Tribe', 'Customer', 'Product', 'Product Group', 'Business Line', 'IT Domain', 'Hosting', 'ID',
    'Open.Closed', 'Financial Code', 'Financial Report Display',
    'DevOps.ProjectSelectedDeploymentApps', 'L1 Distribution Effort', 'L2 Distribution Effort',
    'ITOPS Distribution Effort', 'Application Management Distribution Effort',
    'Information Security Distribution Effort', 'Subject to L1 Distribution',
    'Subject to App Management Distribution', 'Subject to ITOPS Distribution')
