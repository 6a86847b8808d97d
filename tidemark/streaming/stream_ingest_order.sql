SELECT request_id, report_date, requested_at,
    row_number() OVER (ORDER BY requested_at, request_id) AS position,
    dense_rank() OVER (ORDER BY year(requested_at AT TIME ZONE 'UTC')) - 1 AS batch
FROM api_responses
