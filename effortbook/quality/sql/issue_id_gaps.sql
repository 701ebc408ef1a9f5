SELECT (row_number() OVER (ORDER BY gap_size DESC, prev_id))::INT AS position, *
FROM (
    SELECT issue_id AS prev_id, lead(issue_id) OVER (ORDER BY issue_id) AS next_id,
           next_id - prev_id - 1 AS gap_size
    FROM current_issues
)
WHERE gap_size > 50 QUALIFY position <= 20
