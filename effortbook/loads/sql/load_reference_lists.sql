WITH fields AS (
    SELECT item_id, list_name, f.key AS field_name,
           IF(f.type = 'ARRAY', json_extract(f.value, '$[*]'), [f.value]) AS parts
    FROM current_list_items, json_each(fields) f
    WHERE NOT starts_with(f.key, '__')
)
SELECT item_id, field_name, (place - 1)::INT AS position, list_name,
       CASE WHEN json_exists(v, '$.Email') THEN coalesce(nullif(v ->> 'Email', ''), v ->> 'Title')
           WHEN json_exists(v, '$.LookupValue') THEN v ->> 'LookupValue' ELSE v ->> '$'
       END AS field_value
FROM (SELECT *, unnest(parts) AS v, generate_subscripts(parts, 1) AS place FROM fields)
