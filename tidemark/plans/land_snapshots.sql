SELECT c.coin_id AS coin, CAST(d.day AS DATE) AS report_date, a.status, a.body
FROM coin_registry c
CROSS JOIN generate_series(DATE '2019-01-01', DATE '2025-12-31', INTERVAL 1 DAY) d(day)
LEFT JOIN (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY coin, report_date ORDER BY requested_at, request_id) = 1
) a ON a.coin = c.coin_id AND a.report_date = CAST(d.day AS DATE)
WHERE c.tracked
