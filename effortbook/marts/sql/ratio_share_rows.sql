WITH described AS (
    SELECT b.*, project_key, tribe, open_closed, IF(row_kind = 'main', p.category, NULL) AS kind,
           IF(kind = 'Board', 0, logged) AS own,
           IF(kind IN ('Customer', 'Maintenance & CRs'), logged, 0) AS served,
           IF(kind IN ('Customer', 'Maintenance & CRs', 'Product'), logged, 0) AS secured,
           IF(hosting = 'HostingOwn', logged, 0) AS hosted
    FROM ratio_effort_base b LEFT JOIN stage_projects p USING (project_id)
), fractions AS (
    SELECT *, IF(abs(sum(own) OVER t) > 1e-9, own / sum(own) OVER t, 0) AS of_tribe,
           IF(abs(sum(served) OVER m) > 1e-9, served / sum(served) OVER m, 0) AS of_served,
           IF(abs(sum(secured) OVER m) > 1e-9, secured / sum(secured) OVER m, 0) AS of_secured,
           IF(abs(sum(hosted) OVER m) > 1e-9, hosted / sum(hosted) OVER m, 0) AS of_hosted
    FROM described WINDOW m AS (PARTITION BY period), t AS (PARTITION BY period, tribe)
)
SELECT *, of_tribe * sum(logged - own) OVER (PARTITION BY period, tribe) AS team_share,
       of_served * sum(IF(project_key = 'DESK', logged, 0)) OVER m AS l1_share,
       of_served * sum(IF(project_key = 'ESC', logged, 0)) OVER m AS l2_share,
       of_secured * sum(IF(project_key = 'SEC', logged, 0)) OVER m AS infosec_share,
       of_hosted * sum(IF(project_key IN ('INF', 'OPS'), logged - user_support, 0)) OVER m
           AS infra_share,
       of_hosted * sum(IF(project_key = 'APP', logged, 0)) OVER m AS app_share
FROM fractions WINDOW m AS (PARTITION BY period)
QUALIFY kind IS DISTINCT FROM 'Board'
