-- Accepted responses whose body id differs from the requested coin.
WITH accepted AS (
  SELECT coin, report_date,
         CASE WHEN status = 200
              AND coalesce(CASE WHEN json_valid(body)
                      THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false) THEN body END AS body
  FROM api_responses
), ok AS (
  SELECT coin, report_date,
         CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS body_id
  FROM accepted WHERE body IS NOT NULL
)
SELECT coin, body_id, count(*) AS responses, min(report_date) AS first_date, max(report_date) AS last_date
FROM ok WHERE body_id IS NOT NULL AND body_id <> coin
GROUP BY coin, body_id
