SELECT user_name, record_id,
       CASE WHEN lower(hr_status) IN ('active', 'aktif') THEN true
           WHEN lower(hr_status) IN ('inactive', 'inaktif', 'ınaktif') THEN false END AS is_active,
       team, unit, upper_unit, sourcing, start_date, exit_date
FROM hr_records
WHERE user_name <> 'Eski kullanıcı'
QUALIFY row_number() OVER (
    PARTITION BY user_name ORDER BY is_active DESC NULLS FIRST, created_at DESC, record_id DESC) = 1
UNION ALL BY NAME
SELECT 'Eski kullanıcı' AS user_name, false AS is_active, 'Inhouse' AS sourcing
