WITH labelled AS (
    SELECT issue_id, author.account_id AS author_id, day,
           unnest(['project', 'issue', 'author', 'month']) AS ranking,
           unnest([split_part(issue_key, '-', 1), issue_id::VARCHAR, author.account_id,
                   IF(year(day) >= 2024, strftime(day, '%Y-%m'), NULL)]) AS member
    FROM (SELECT *, timezone('UTC', started)::DATE AS day FROM orphan_worklogs)
), grouped AS (
    SELECT ranking, member, count(*) AS worklogs, count(DISTINCT issue_id) AS missing_issues,
           count(DISTINCT author_id) AS authors, min(day) AS first_day, max(day) AS last_day
    FROM labelled WHERE member IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY missing_issues DESC, member) AS n
    FROM grouped WHERE ranking = 'project' QUALIFY n <= 15
    UNION ALL
    SELECT *, row_number() OVER (ORDER BY worklogs DESC, member::BIGINT) AS n
    FROM grouped WHERE ranking = 'issue' QUALIFY n <= 100
    UNION ALL
    SELECT *, row_number() OVER (ORDER BY worklogs DESC, member) AS n
    FROM grouped WHERE ranking = 'author' QUALIFY n <= 30
    UNION ALL
    SELECT *, row_number() OVER (ORDER BY member DESC) AS n
    FROM grouped WHERE ranking = 'month' QUALIFY n <= 15
)
SELECT ranking, n::INT AS position, * EXCLUDE (ranking, n) FROM ranked
