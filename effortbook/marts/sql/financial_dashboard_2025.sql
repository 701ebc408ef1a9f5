WITH ratios AS (
    SELECT period, project_id, ratio_capex FROM capex_ratio_months WHERE has_ratio
    QUALIFY row_id = max(row_id) OVER (PARTITION BY period, project_id)
), parts AS (
    SELECT e.period, e.project_id, row_kind, amount, ratio_capex,
           coalesce(amount, final_effort) AS reported_effort,
           distributed_effort + gain + l1_typed + l2_typed AS operations_total,
           l1_share + l1_typed AS support, app_share + l2_typed AS app,
           operations_total - support - app AS rest, rest < l2_share - 1e-9 AS is_short,
           IF(is_short, abs(rest), rest) AS infra,
           CASE WHEN NOT is_short THEN 1 WHEN abs(support + app + infra) <= 1e-9 THEN 0
               ELSE operations_total / (support + app + infra) END AS factor
    FROM ratio_effort_rows e
    LEFT JOIN effort_overrides o ON row_kind = 'main' AND o.period = e.period
        AND o.project_id = e.project_id
    LEFT JOIN ratios r ON row_kind = 'main' AND r.period = e.period AND r.project_id = e.project_id
)
SELECT period, project_id, row_kind, reported_effort, amount IS NOT NULL AS has_adjustment,
       reported_effort * ratio_capex AS capex_effort, reported_effort - capex_effort AS opex_effort,
       operations_total, reported_effort - operations_total AS dev_effort,
       support * factor AS support_effort, app * factor AS app_effort,
       infra * factor AS infra_effort
FROM parts
