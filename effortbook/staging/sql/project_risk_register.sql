WITH items AS (
    SELECT *, fields ->> 'Title' AS title, fields ->> 'Escalation' AS level FROM current_list_items
)
SELECT i.item_id, i.title AS project_code, i.fields ->> 'Progress' AS progress,
       CASE i.fields ->> 'ExecutiveDashboard' WHEN '1' THEN true WHEN '0' THEN false END
           AS is_executive,
       CASE i.fields ->> 'Strategic' WHEN '1' THEN true WHEN '0' THEN false END AS is_strategic,
       IF(try_cast(i.level AS DOUBLE) % 1 = 0, try_cast(i.level AS INT), NULL) AS escalation,
       count(*) FILTER (o.list_name = 'project_risks') AS risks,
       count(*) FILTER (o.list_name = 'project_risks' AND (o.fields ->> 'RiskStatus') = 'Open')
           AS open_risks,
       max(o.fields ->> 'Team') FILTER (o.list_name = 'team_map') AS team,
       count(*) FILTER (o.list_name = 'project_registry') > 0 AS in_registry
FROM items i LEFT JOIN items o ON o.title = i.title
WHERE i.list_name = 'project_inventory'
GROUP BY ALL
