SELECT period, project_id, row_kind,
       CASE WHEN row_kind IN ('base', 'user_support') AND final_effort < -1e-9 THEN 'negative'
           WHEN abs(final_effort - component_sum) > 0.01 + 1e-9 THEN 'mismatch'
           WHEN raw_effort > 1e-9 AND NOT has_adjustment AND final_effort > 1.5 * raw_effort + 1e-9
               THEN 'over_150_percent' END AS error_type,
       raw_effort, final_effort, component_sum
FROM (
    SELECT *, dev_effort + support_effort + app_effort + infra_effort AS component_sum
    FROM distributed_efforts_2026
)
WHERE error_type IS NOT NULL
