SELECT period_code AS period, title AS period_name, coalesce(lock_flag = 'Evet', false) AS is_locked,
       lock_date, try_cast(period_code || '-01' AS DATE) AS period_start,
       last_day(period_start) AS period_end
FROM calc_periods
WHERE regexp_full_match(period_code, '[0-9]{4}-(0[1-9]|1[0-2])') AND period_code <= '2026-06'
