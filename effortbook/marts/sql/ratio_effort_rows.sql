WITH roles AS (
    SELECT *, l1_share + l2_share + infosec_share + infra_share + app_share AS distributed_effort,
           logged + team_share + distributed_effort - excluded AS final_effort,
           coalesce(open_closed = 'closed', false) AS gives,
           coalesce(NOT gives AND kind = 'Customer', false) AS takes
    FROM ratio_share_rows
)
SELECT *,
       CASE WHEN period < '2025-07' OR sum(takes::INT) OVER m = 0 THEN 0
           WHEN gives THEN -distributed_effort
           WHEN takes THEN sum(IF(gives, distributed_effort, 0)) OVER m / sum(takes::INT) OVER m
           ELSE 0 END AS gain
FROM roles WINDOW m AS (PARTITION BY period)
