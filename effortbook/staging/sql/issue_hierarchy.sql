WITH nodes AS (
    SELECT issue_id, issue_key, parent_key,
           IF(lower(issue_type) IN ('epic', 'epik'),
              {'epic_id': issue_id, 'epic_key': issue_key, 'epic_name': summary}, NULL) AS epic
    FROM work_issues
), parents AS (
    SELECT * FROM nodes QUALIFY issue_id = max(issue_id) OVER (PARTITION BY issue_key)
)
SELECT n.issue_id, a.issue_id AS l1_issue_id, b.issue_id AS l2_issue_id, c.issue_id AS l3_issue_id,
       d.issue_id AS l4_issue_id, e.issue_id AS l5_issue_id,
       unnest(coalesce(n.epic, a.epic, b.epic, c.epic, d.epic, e.epic))
FROM nodes n
LEFT JOIN parents a ON a.issue_key = n.parent_key
LEFT JOIN parents b ON b.issue_key = a.parent_key
LEFT JOIN parents c ON c.issue_key = b.parent_key
LEFT JOIN parents d ON d.issue_key = c.parent_key
LEFT JOIN parents e ON e.issue_key = d.parent_key
