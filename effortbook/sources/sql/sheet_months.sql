-- One row per sheet line and month, with that month's five cells.
SELECT row_id, sheet, sheet_year, project_id, project_name, month_num::INT AS month_num,
       sheet_year || '-' || lpad(month_num::VARCHAR, 2, '0') AS period,
       IF(isnan(amounts[month_num]), NULL, amounts[month_num]) AS amount,
       IF(isnan(capex[month_num]), NULL, capex[month_num]) AS ratio_capex,
       IF(isnan(opex[month_num]), NULL, opex[month_num]) AS ratio_opex,
       IF(isnan(plans[month_num]), NULL, plans[month_num]) AS planned,
       IF(isnan(actuals[month_num]), NULL, actuals[month_num]) AS actual
FROM (
    SELECT *, unnest(range(1, 13)) AS month_num, list_value(*COLUMNS('_adjusted$')) AS amounts,
           list_value(*COLUMNS('_capex$')) AS capex, list_value(*COLUMNS('_opex$')) AS opex,
           list_value(*COLUMNS('_planned$')) AS plans, list_value(*COLUMNS('_actual$')) AS actuals
    FROM month_sheets
)
