WITH RECURSIVE edges AS (
    SELECT unnest([source_issue_id, target_issue_id]) AS a,
           unnest([target_issue_id, source_issue_id]) AS b
    FROM map_issue_links
    WHERE link_type <> 'Bütçe' AND source_issue_id <> target_issue_id
      AND source_issue_id IN (SELECT issue_id FROM work_issues)
), reach(issue_id, label) AS (
    SELECT a, a FROM edges UNION SELECT b, label FROM reach JOIN edges ON a = issue_id
    WHERE label < b
)
SELECT issue_id, cluster_id, count(*) OVER c AS cluster_size,
       count(DISTINCT project_id) OVER c AS cluster_projects,
       count(*) FILTER (status.category <> 'Done') OVER c AS open_issues
FROM (SELECT issue_id, min(label) AS cluster_id FROM reach GROUP BY ALL) JOIN work_issues
    USING (issue_id)
WINDOW c AS (PARTITION BY cluster_id)
