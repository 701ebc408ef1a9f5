SELECT user_id, display_name, u.email, u.team, u.unit, upper_unit, manager_director,
       manager_deputy_gm,
       sourcing, u.is_active, hr_status, total_hours
FROM stage_users u JOIN dim_users USING (user_id)
LEFT JOIN load_hr_records ON record_id = hr_record_id
