SELECT row_id, month_num, period, monthname(make_date(2000, month_num, 1)) AS month_name,
       project_id,
       project_name, amount
FROM sheet_months WHERE sheet = 'adjustment' AND sheet_year IS NOT NULL AND abs(amount) > 1e-9
