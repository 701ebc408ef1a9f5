WITH fields AS (
    SELECT record_id, f.key, f.type = 'ARRAY' AS is_list,
           IF(is_list, json_extract(f.value, '$[*]'), [f.value]) AS parts
    FROM hr_records, json_each(try_cast(form_fields AS JSON)) f
), part_texts AS (
    SELECT *, CASE WHEN json_exists(v, '$.value') THEN v ->> 'value'
                  WHEN json_exists(v, '$.displayName') THEN v ->> 'displayName'
                  WHEN json_exists(v, '$.name') THEN v ->> 'name'
                  WHEN json_exists(v, '$.accountId') THEN v ->> 'accountId'
                  WHEN v::VARCHAR NOT IN ('""', '0', '0.0', 'false') THEN v ->> '$' END AS text
    FROM (SELECT *, unnest(parts) AS v, generate_subscripts(parts, 1) AS place FROM fields)
), texts AS (
    SELECT record_id, key, string_agg(text, ', ' ORDER BY place) AS text
    FROM part_texts WHERE text <> '' OR NOT is_list GROUP BY ALL
)
SELECT record_id, user_name, email,
       max(text) FILTER (key = 'manager_director') AS manager_director,
       max(text) FILTER (key = 'manager_deputy_gm') AS manager_deputy_gm,
       max(text) FILTER (key = 'manages_team') AS manages_team,
       max(text) FILTER (key = 'company_info') AS company_info
FROM hr_records LEFT JOIN texts USING (record_id)
GROUP BY ALL
