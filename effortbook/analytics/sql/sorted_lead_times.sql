SELECT issue_type, priority, count(*) AS resolved_issues,
       count(*) FILTER (timezone('UTC', resolved)::DATE > due_date) AS late_issues,
       list_sort(list((epoch_us(resolved) - epoch_us(created)) / 864e8)) AS days
FROM work_issues WHERE resolved >= created GROUP BY ALL
