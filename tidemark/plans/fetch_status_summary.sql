-- Responses per report date, status and outcome.
WITH r AS (
  SELECT report_date, status, coin,
         CASE WHEN status IS DISTINCT FROM 200 THEN 'status'
              WHEN NOT json_valid(body) THEN 'malformed'
              WHEN json_type(body) <> 'OBJECT' THEN 'malformed'
              WHEN len(json_keys(body)) = 0 THEN 'empty'
              ELSE 'accepted' END AS outcome
  FROM api_responses
)
SELECT report_date, status, outcome, count(*) AS responses, count(DISTINCT coin) AS coins
FROM r GROUP BY report_date, status, outcome
