SELECT period, project_id, max_by(amount, row_id) AS amount FROM adjustment_months GROUP BY ALL
