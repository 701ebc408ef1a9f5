SELECT period, project_id, row_kind, logged, team_share, distributed_effort, final_effort,
       final_effort * capex_weight AS capex_effort, final_effort * opex_weight AS opex_effort,
       distributed_effort + gain AS distributed_adjusted, final_effort + gain AS final_adjusted,
       final_adjusted - outsourced AS inhouse_effort, outsourced AS outsource_effort
FROM ratio_effort_rows
