WITH entries AS (
    SELECT period, project_id, coalesce(w.tribe, 'N/A') AS team, issue_type, project_key,
           coalesce(time_spent_seconds, 0) / 28800 AS days,
           IF(w.category = 'Board', days, 0) AS shared,
           IF(issue_type IN ('Operation & L1 Support', 'Second Level Support (L2)'), days, 0)
               AS support,
           coalesce(subject_l1, subject_app, subject_itops) IS NOT NULL AS is_source,
           IF(w.category = 'Board' OR is_source, 0, days - support) AS base,
           [subject_l1, subject_app, IF(issue_type = 'User Support', NULL, subject_itops)]
               AS subjects,
           [receives_l1, receives_app, receives_itops] AS receipts
    FROM snapshot_worklog_rows w LEFT JOIN snapshot_project_rows USING (snapshot_period, project_id)
    WHERE period LIKE '2026-%'
), own AS (
    SELECT *, base + IF(abs(sum(base) OVER t) > 1e-9, base * sum(shared) OVER t / sum(base) OVER t,
           0) AS dev
    FROM entries WINDOW t AS (PARTITION BY period, team) QUALIFY NOT is_source
), pools AS (
    SELECT period, pool, sum(days) AS amount FROM (SELECT *, unnest([1, 2, 3]) AS pool FROM entries)
    WHERE subjects[pool] IS NOT NULL GROUP BY ALL
), receivers AS (
    SELECT period, pool, project_id, dev, sum(dev) OVER (PARTITION BY period, pool) AS all_dev
    FROM (SELECT *, unnest([1, 2, 3]) AS pool FROM own) WHERE lower(receipts[pool]) = 'yes'
), efforts(period, project_id, closed, live) AS (
    SELECT period, project_id, dev + support, 0 FROM own
    UNION ALL
    SELECT period, project_id, IF(abs(all_dev) > 1e-9, amount * dev / all_dev, 0), 0
    FROM receivers JOIN pools USING (period, pool)
    UNION ALL
    SELECT period, project_id, days, 0 FROM entries
    WHERE project_key = 'OPS' AND issue_type = 'User Support'
    UNION ALL SELECT period, project_id, 0, final_effort FROM distributed_efforts_2026
)
SELECT period, project_id,
       period IN (SELECT period FROM snapshot_worklog_rows
           WHERE is_period_locked AND updated_run = 1)
           AS is_frozen,
       sum(closed) AS closed_effort, sum(live) AS live_effort
FROM efforts GROUP BY period, project_id
