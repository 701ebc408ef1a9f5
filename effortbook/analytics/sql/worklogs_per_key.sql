WITH keyed AS (
    SELECT period, unnest(['issue_id', 'project_id', 'author_id', 'author_name']) AS column_name,
           unnest([issue_id::VARCHAR, project_id::VARCHAR, author_id, author_name]) AS key_value
    FROM (SELECT * REPLACE (unnest([period, 'all']) AS period) FROM fact_worklogs)
)
SELECT period, column_name, key_value,
       (sum(count(*)) OVER (PARTITION BY period, column_name))::BIGINT AS total_rows,
       count(*) AS true_rows
FROM keyed GROUP BY period, column_name, key_value
