WITH people AS (
    SELECT account_id AS user_id, display_name, email,
           coalesce(sum(time_spent_seconds), 0) / 3600 AS hours_logged
    FROM fact_worklogs JOIN current_accounts ON account_id = author_id WHERE period = '2026-06'
    GROUP BY ALL
)
SELECT * EXCLUDE (n),
       CASE WHEN hours_logged > 160 THEN 'over' WHEN hours_logged < 80 THEN 'under'
           ELSE 'balanced' END AS band,
       IF(n <= 10, n, NULL)::INT AS top_rank
FROM (SELECT *, row_number() OVER (ORDER BY hours_logged DESC, user_id) AS n FROM people)
