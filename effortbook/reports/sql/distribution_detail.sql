SELECT (row_number() OVER (
           ORDER BY period DESC, round(final_effort, 6) DESC, project_id NULLS LAST, row_kind))::INT
               AS position,
       period, project_id, row_kind, project_name, customer, raw_effort, team_share,
       distributed_effort,
       final_effort, capex_effort, opex_effort
FROM distributed_efforts_2026 LEFT JOIN stage_projects USING (project_id)
QUALIFY position <= 500
