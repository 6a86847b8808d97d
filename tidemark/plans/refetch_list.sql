-- Requested coin-days of 2019-01-01 .. 2025-12-31 without an accepted response.
WITH grid AS (
  SELECT coin_id AS coin, CAST(d AS DATE) AS report_date
  FROM coin_registry, generate_series(DATE '2019-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS t(d)
  WHERE tracked
), r AS (
  SELECT coin, report_date, status, requested_at, request_id,
         status = 200 AND coalesce(CASE WHEN json_valid(body)
                                        THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false) AS ok,
         row_number() OVER (PARTITION BY coin, report_date ORDER BY requested_at DESC, request_id DESC) AS rn
  FROM api_responses
), agg AS (
  SELECT coin, report_date, count(*) AS attempts, bool_or(ok) AS covered,
         max(CASE WHEN rn = 1 THEN status END) AS last_status
  FROM r GROUP BY coin, report_date
)
SELECT g.coin, g.report_date, CAST(coalesce(a.attempts, 0) AS BIGINT) AS attempts, a.last_status
FROM grid g LEFT JOIN agg a ON a.coin = g.coin AND a.report_date = g.report_date
WHERE NOT coalesce(a.covered, false)
