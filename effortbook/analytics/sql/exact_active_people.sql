SELECT ['tribe_period', 'tribe', 'period', 'total'][grouping(tribe, period) + 1] AS grain, tribe,
       period,
       count(*) AS worklogs, count(DISTINCT author_id) AS people, count(DISTINCT issue_id) AS issues
FROM (SELECT * REPLACE (coalesce(tribe, 'N/A') AS tribe) FROM fact_worklogs)
GROUP BY CUBE (tribe, period) HAVING count(*) > 0
