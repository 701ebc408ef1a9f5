SELECT row_id, month_num, period, project_id, ratio_capex, ratio_opex,
       ratio_capex IS NOT NULL OR ratio_opex IS NOT NULL AS has_ratio
FROM sheet_months WHERE sheet = 'capex_ratio'
