-- Responses with status 200 whose body is a JSON object with at least one key.
SELECT request_id, coin, report_date, requested_at, body
FROM api_responses
WHERE status = 200
  AND coalesce(CASE WHEN json_valid(body)
                    THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false)
