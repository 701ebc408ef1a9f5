SELECT worklog_id, trx_date, date_trunc('month', trx_date)::DATE AS month_start, issue_key,
       issue_type,
       capex_opex, epic_name, author_name, team, sourcing, hours, person_days
FROM fact_worklogs LEFT JOIN issue_hierarchy USING (issue_id)
