WITH RECURSIVE edges AS (
    SELECT DISTINCT IF(direction = 'outward', source_issue_id, target_issue_id) AS blocker,
           IF(direction = 'outward', target_issue_id, source_issue_id) AS issue_id
    FROM map_issue_links
    WHERE link_type = 'Blocks' AND source_issue_id <> target_issue_id AND target_status <> 'Done'
      AND source_issue_id IN (SELECT issue_id FROM open_issues)
), reach(blocker, issue_id) AS (
    SELECT * FROM edges UNION SELECT r.blocker, e.issue_id
    FROM reach r JOIN edges e ON e.blocker = r.issue_id
), walks(origin, issue_id, steps) AS (
    SELECT *, 1 FROM edges WHERE blocker NOT IN (SELECT issue_id FROM edges)
    UNION
    SELECT origin, e.issue_id, steps + 1 FROM walks w JOIN edges e ON e.blocker = w.issue_id
    WHERE steps < (SELECT count(*) FROM reach r WHERE r.issue_id = e.issue_id)
), nearest AS (
    SELECT * FROM walks QUALIFY row_number() OVER (PARTITION BY issue_id ORDER BY steps, origin) = 1
)
SELECT issue_id, direct_blockers, count(*) FILTER (blocker <> issue_id) AS all_blockers,
       bool_or(blocker = issue_id) AS in_cycle, origin AS start_with_id, steps AS distance
FROM (SELECT issue_id, count(*) AS direct_blockers FROM edges GROUP BY ALL)
JOIN reach USING (issue_id) LEFT JOIN nearest USING (issue_id)
GROUP BY ALL
