WITH versions AS (
    SELECT *, lead(loaded_at) OVER (PARTITION BY worklog_id ORDER BY loaded_at) AS superseded_at
    FROM (SELECT DISTINCT worklog_id, loaded_at, author.account_id AS author_id,
                 timezone('UTC', started)::DATE AS work_day, time_spent_seconds AS seconds
          FROM worklogs)
), watched AS (
    SELECT DISTINCT author_id, day AS work_day,
           coalesce(expected_days, IF(isodow(day) > 5, 0, 1)) AS expected_days,
           timezone('UTC', (day + 8)::TIMESTAMP) AS raised_at
    FROM (SELECT *, work_day + unnest(range(31))::INT AS day FROM versions)
    LEFT JOIN holidays ON holiday_date = day
    WHERE author_id IS NOT NULL AND loaded_at <= raised_at
      AND raised_at < (SELECT max(loaded_at) FROM worklogs)
), moments AS (
    SELECT DISTINCT * FROM (
        SELECT w.*, unnest([raised_at, loaded_at, superseded_at]) AS moment
        FROM watched w LEFT JOIN versions USING (author_id, work_day) WHERE expected_days > 0)
    WHERE moment BETWEEN raised_at AND raised_at + INTERVAL 720 HOUR
), totals AS (
    SELECT m.*, coalesce(sum(seconds), 0) / 28800 AS days
    FROM moments m
    LEFT JOIN versions v ON v.author_id = m.author_id AND v.work_day = m.work_day
        AND loaded_at <= moment AND coalesce(superseded_at > moment, true)
    GROUP BY ALL
)
SELECT author_id, work_day, expected_days, min_by(days, moment) AS actual_days, raised_at,
       min(moment) FILTER (days >= expected_days) AS withdrawn_at
FROM totals GROUP BY author_id, work_day, expected_days, raised_at
HAVING actual_days < expected_days
