-- Per coin: span, days present and missing, raw rows, staged days with no price.
WITH staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), spans AS (
  SELECT id, min(report_date) AS first_date, max(report_date) AS last_date,
         count(DISTINCT report_date) AS days_present, count(*) AS raw_rows
  FROM price_loads WHERE id IS NOT NULL GROUP BY id
), nulls AS (
  SELECT id, count(*) FILTER (WHERE market_data__current_price__usd IS NULL) AS null_price_days FROM staged GROUP BY id
)
SELECT s.id, first_date, last_date, days_present,
       CAST(last_date - first_date + 1 - days_present AS BIGINT) AS days_missing, raw_rows,
       CAST(coalesce(null_price_days, 0) AS BIGINT) AS null_price_days
FROM spans s LEFT JOIN nulls n ON n.id = s.id
