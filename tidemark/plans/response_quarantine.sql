-- Responses that yield no raw row, with the reason.
SELECT request_id, coin, report_date, status,
       CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
            WHEN NOT json_valid(body) THEN 'malformed'
            WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
            ELSE 'empty' END AS reason,
       body
FROM api_responses
WHERE NOT (status = 200
           AND coalesce(CASE WHEN json_valid(body)
                             THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false))
