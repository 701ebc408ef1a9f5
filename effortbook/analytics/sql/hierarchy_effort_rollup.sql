WITH RECURSIVE nodes AS (
    SELECT i.issue_id, p.issue_id AS parent,
           (SELECT coalesce(sum(time_spent_seconds), 0) FROM fact_worklogs f
               WHERE f.issue_id = i.issue_id)
               ::BIGINT AS own_seconds
    FROM work_issues i LEFT JOIN issues_by_key p ON p.issue_key = i.parent_key
), ancestry(issue_id, ancestor) AS (
    SELECT issue_id, parent FROM nodes WHERE parent IS NOT NULL
    UNION
    SELECT a.issue_id, parent FROM ancestry a JOIN nodes n ON n.issue_id = ancestor
    WHERE parent IS NOT NULL
), rooted(issue_id, root_id, depth) AS (
    SELECT issue_id, issue_id, 0 FROM nodes WHERE parent IS NULL
    UNION ALL SELECT n.issue_id, root_id, depth + 1
    FROM rooted r JOIN nodes n ON parent = r.issue_id
), below AS (
    SELECT ancestor, bool_or(issue_id = ancestor) AS loops,
           count(*) FILTER (issue_id <> ancestor) AS size,
           sum(own_seconds) FILTER (issue_id <> ancestor) AS seconds
    FROM ancestry JOIN nodes USING (issue_id) GROUP BY ancestor
)
SELECT issue_id, root_id, depth, coalesce(loops, false) AS in_cycle,
       coalesce(size, 0) AS descendants,
       own_seconds, (own_seconds + coalesce(seconds, 0))::BIGINT AS subtree_seconds
FROM nodes LEFT JOIN rooted USING (issue_id) LEFT JOIN below ON ancestor = issue_id
