-- Rows seen and failures of each enabled raw row rule, per report date.
WITH rules AS (
  SELECT rule_name FROM quality_rules
  WHERE enabled AND table_name = 'price_loads' AND check_kind IN ('not_null', 'min_value', 'expression')
), per_day AS (
  SELECT report_date, count(*) AS rows_seen,
         count(*) FILTER (WHERE id IS NULL) AS id_null,
         count(*) FILTER (WHERE market_data__current_price__usd IS NULL) AS price_null
  FROM price_loads GROUP BY report_date
)
SELECT d.report_date, r.rule_name, d.rows_seen,
       CASE r.rule_name WHEN 'raw_id_not_null' THEN d.id_null WHEN 'raw_price_not_null' THEN d.price_null END AS failures
FROM per_day d, rules r
