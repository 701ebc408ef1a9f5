WITH kept AS (
    SELECT issue_id, count(*) AS fields, string_agg(f.key, ',' ORDER BY f.key) AS field_ids,
           '{' || string_agg('"' || f.key || '":' || f.value, ',' ORDER BY f.id) || '}' AS packed
    FROM current_issues, json_each(try_cast(custom_fields AS JSON)) f
    WHERE f.type <> 'NULL'
      AND regexp_full_match(f.key, 'customfield_(10000|10014|10019|10020|10037|10100|10126|10129|10306)')
    GROUP BY ALL
)
SELECT issue_id, 'issue_' || issue_key AS record_id, coalesce(fields, 0)::INT AS field_count,
       field_ids, packed
FROM current_issues LEFT JOIN kept USING (issue_id)
