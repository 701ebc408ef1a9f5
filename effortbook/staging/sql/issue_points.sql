SELECT issue_id, IF(regexp_full_match(text, '[0-9]+(\.[0-9]+)?'), text, NULL)::DOUBLE AS points
FROM (SELECT issue_id, try_cast(custom_fields AS JSON) ->> 'customfield_10037' AS text
    FROM work_issues)
