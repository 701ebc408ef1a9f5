SELECT period, project_id, row_kind, logged, team_share, l1_share, l2_share, infosec_share,
       infra_share, app_share
FROM ratio_share_rows
