SELECT row_id, month_num, period, project_id, project_name, planned, actual,
       actual - planned AS variance_hours, 100 * overrun AS variance_pct,
       CASE WHEN overrun IS NULL THEN 'Incomplete Data' WHEN actual <= planned THEN 'On Track'
           WHEN overrun <= 0.1 THEN 'Slight Overrun' WHEN overrun <= 0.2 THEN 'Moderate Overrun'
           ELSE 'Significant Overrun' END AS indicator
FROM (SELECT *, IF(abs(planned) > 1e-9, (actual - planned) / planned, NULL) AS overrun
    FROM sheet_months)
WHERE sheet = 'operation' AND (planned IS NOT NULL OR actual IS NOT NULL)
