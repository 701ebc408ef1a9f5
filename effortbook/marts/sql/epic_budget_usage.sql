WITH efforts AS (
    SELECT epic_id, sum(final_effort) AS epic_effort
    FROM team_effort_normalization JOIN fact_worklogs USING (worklog_id) GROUP BY ALL
), linked AS (
    SELECT DISTINCT source_issue_id AS epic_id, target_key AS budget_key,
           IF(isnan(budget.person_days), NULL, budget.person_days) AS budget_person_days,
           budget.budget_year
    FROM map_issue_links LEFT JOIN work_issues ON issue_id = target_issue_id
    WHERE link_type = 'Bütçe' AND target_key IS NOT NULL
)
SELECT epic_id, budget_key, issue_key AS epic_key, epic_effort, budget_person_days, budget_year,
       100 * epic_effort / nullif(sum(budget_person_days) OVER (PARTITION BY epic_id), 0)
           AS used_pct
FROM efforts JOIN work_issues ON issue_id = epic_id LEFT JOIN linked USING (epic_id)
