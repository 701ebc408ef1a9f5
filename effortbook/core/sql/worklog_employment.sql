WITH pairs AS (
    SELECT w.worklog_id, w.trx_date, w.author_name, w.person_days, r.*,
           coalesce(r.start_date > trx_date, false) AS starts_later,
           coalesce(r.exit_date < trx_date, false) AS ended_earlier,
           r.record_id IS NOT NULL AND NOT starts_later AND NOT ended_earlier AS covers,
           timezone('UTC', r.created_at)::DATE <= trx_date AS existed
    FROM fact_worklogs w
    LEFT JOIN hr_records r ON r.user_name = w.author_name AND r.user_name <> 'Eski kullanıcı'
        AND coalesce(r.exit_date >= r.start_date, true)
), placed AS (
    SELECT worklog_id, trx_date, author_name, person_days,
           CASE WHEN count(record_id) = 0 THEN 'no_record' WHEN bool_or(covers) THEN 'employed'
               WHEN bool_and(starts_later) THEN 'before_start'
               WHEN bool_and(ended_earlier) THEN 'after_exit' ELSE 'between' END AS placement,
           count(*) FILTER (covers) AS covering_records,
           first(record_id ORDER BY IF(existed, created_at, NULL) DESC NULLS LAST, created_at,
               record_id DESC) FILTER (covers) AS record_id
    FROM pairs GROUP BY ALL
)
SELECT placed.*, team, unit, sourcing FROM placed LEFT JOIN hr_records USING (record_id)
