-- The periods that each of the two replayed snapshot runs covers.
SELECT run, today, period_code AS snapshot_period,
       coalesce(lock_flag = 'Evet' AND (lock_date IS NULL OR timezone('UTC', lock_date) < today),
           false)
           AS is_period_locked
FROM (VALUES (1, DATE '2026-05-20'), (2, DATE '2026-06-30')) runs(run, today)
JOIN calc_periods ON period_code <= strftime(today, '%Y-%m')
