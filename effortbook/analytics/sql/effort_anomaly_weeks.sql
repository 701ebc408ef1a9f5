WITH weeks AS (
    SELECT author_id, date_trunc('week', trx_date)::DATE AS week_start,
           coalesce(sum(time_spent_seconds), 0)::DOUBLE AS seconds
    FROM fact_worklogs WHERE author_id IS NOT NULL AND trx_date < DATE '2026-06-29' GROUP BY ALL
), habits AS (
    SELECT author_id, median(seconds) AS usual, mad(seconds) AS spread FROM weeks GROUP BY ALL
    HAVING count(*) >= 8
)
SELECT author_id, week_start, seconds / 3600 AS hours, usual / 3600 AS usual_hours,
       spread / 3600 AS spread_hours, IF(seconds > usual, 'high', 'low') AS direction
FROM weeks JOIN habits USING (author_id)
WHERE abs(seconds - usual) > 28800 AND abs(seconds - usual) > 5 * spread
