-- The days on which runs are replayed, with the instant before which each sees deliveries.
SELECT today, timezone('UTC', IF(today = DATE '2026-06-30', DATE '9999-01-01', today)::TIMESTAMP)
    AS cutoff
FROM (SELECT unnest(['2026-03-01', '2026-05-20', '2026-06-01', '2026-06-23', '2026-06-30'])::DATE
    AS today)
