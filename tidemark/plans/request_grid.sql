-- Every tracked coin with every date of 2019-01-01 .. 2025-12-31.
SELECT coin_id AS coin, CAST(d AS DATE) AS report_date,
       strftime(CAST(d AS DATE), '%d-%m-%Y') AS date_param,
       '/coins/' || coin_id || '/history' AS path
FROM coin_registry, generate_series(DATE '2019-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
WHERE tracked
