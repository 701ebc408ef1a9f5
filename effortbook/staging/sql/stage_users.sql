SELECT a.account_id AS user_id, a.display_name, a.email,
       coalesce(h.name_surname, a.display_name) AS full_name,
       IF(h.hr_status = 'Inactive', false, a.active) AS is_active,
       h.record_id IS NOT NULL AS has_hr_data, h.record_id AS hr_record_id, h.hr_status, h.team,
       h.unit, h.upper_unit, h.sourcing, h.exit_date
FROM current_accounts a
LEFT JOIN hr_records h ON lower(a.email) = lower(h.email) AND trim(h.email, ' ') <> ''
QUALIFY row_number() OVER (PARTITION BY a.account_id ORDER BY h.created_at DESC,
    h.record_id DESC) = 1
