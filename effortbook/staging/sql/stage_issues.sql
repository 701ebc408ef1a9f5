SELECT issue_id, issue_key, issue_type, project_id, created, status.category AS status_category,
       nullif(trim(concat(
           doc ->> '$.content[0].content[0].text', ' ', doc ->> '$.content[0].content[1].text', ' ',
           doc ->> '$.content[1].content[0].text', ' ', doc ->> '$.content[1].content[1].text', ' ',
           doc ->> '$.content[2].content[0].text'), ' '), '') AS description_text,
       nullif(trim(regexp_replace(array_to_string(labels, ', '), '[\[\]"]', '', 'g'), ' '), '')
           AS labels_text
FROM (SELECT *, try_cast(description AS JSON) AS doc FROM work_issues)
