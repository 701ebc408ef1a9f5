SELECT author_name, period, sum(missing_days) FILTER (day(trx_date) <= 7) AS week1,
       sum(missing_days) FILTER (day(trx_date) BETWEEN 8 AND 14) AS week2,
       sum(missing_days) FILTER (day(trx_date) BETWEEN 15 AND 21) AS week3,
       sum(missing_days) FILTER (day(trx_date) >= 22) AS week4, sum(missing_days) AS total_missing
FROM missing_effort WHERE author_name IS NOT NULL GROUP BY ALL
