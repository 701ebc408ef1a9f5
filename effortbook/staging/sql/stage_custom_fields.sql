WITH fields AS (
    SELECT issue_id, f.key AS field_id, replace(f.key, 'customfield_', '') AS number, f.value AS v,
           f.type AS kind, f.value ->> '$' AS text
    FROM current_issues, json_each(try_cast(custom_fields AS JSON)) f
    WHERE json_type(try_cast(custom_fields AS JSON)) = 'OBJECT'
)
SELECT issue_id, field_id,
       CASE number WHEN '10000' THEN 'Development' WHEN '10014' THEN 'Epic Link'
           WHEN '10019' THEN 'Rank' WHEN '10020' THEN 'Sprint' WHEN '10037' THEN 'Story Points'
           WHEN '10100' THEN 'Acceptance Criteria' WHEN '10126' THEN 'Approvers'
           WHEN '10129' THEN 'Product Choice' WHEN '10306' THEN 'Record Type' ELSE field_id
       END AS field_name,
       text IS NULL OR lower(trim(text, ' ')) IN ('', '[]', 'null') AS is_null_value,
       CASE WHEN is_null_value OR number = '10000' THEN NULL
           WHEN number = '10100' AND kind = 'OBJECT'
               THEN list_aggr(v ->> '$.content[*].content[*].text', 'string_agg', ' ')
           WHEN number = '10126' AND kind = 'ARRAY'
               THEN list_aggr(v ->> '$[*].accountId', 'string_agg', ', ')
           WHEN number = '10020' AND kind = 'ARRAY'
               THEN list_aggr(v ->> '$[*].name', 'string_agg', ', ')
           WHEN number = '10129' AND kind = 'ARRAY'
               THEN list_aggr(v ->> '$[*].value', 'string_agg', ', ')
           WHEN number = '10306' AND kind = 'OBJECT' THEN v ->> 'value'
           WHEN kind = 'OBJECT' THEN coalesce(v ->> 'name', v ->> 'displayName', v ->> 'value',
               text)
           ELSE text
       END AS field_value,
       CASE WHEN number IN ('10020', '10129') AND kind = 'ARRAY'
           THEN list_aggr(v ->> '$[*].id', 'string_agg', ', ')
       END AS value_ids
FROM fields
