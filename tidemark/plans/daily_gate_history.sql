-- The gate for each report date on its own, its clock two days after the day at 08:30 UTC.
WITH staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY report_date) AS pos FROM staged
), backfill AS (
  SELECT a.id, a.symbol, a.name, a.image__small, a.report_date,
         a.market_data__current_price__usd, a.market_data__market_cap__usd, a.market_data__total_volume__usd,
         avg(b.market_data__current_price__usd) AS price_moving_avg_7d,
         avg(b.market_data__market_cap__usd) AS cap_moving_avg_7d,
         avg(b.market_data__total_volume__usd) AS volume_moving_avg_7d
  FROM numbered a
  JOIN numbered b
    ON b.id = a.id AND b.pos BETWEEN a.pos - 6 AND a.pos
   AND b.report_date >= a.report_date - INTERVAL 7 DAY
  GROUP BY ALL
), days AS (
  SELECT DISTINCT report_date FROM price_loads
), raw_c AS (
  SELECT report_date, count(*) FILTER (WHERE id IS NULL) AS raw_id_null,
         count(*) FILTER (WHERE market_data__current_price__usd IS NULL) AS raw_price_null
  FROM price_loads GROUP BY report_date
), fact_c AS (
  SELECT report_date,
         count(*) FILTER (WHERE id IS NULL) AS id_null,
         count(*) FILTER (WHERE report_date IS NULL) AS date_null,
         count(*) FILTER (WHERE market_data__current_price__usd IS NULL) AS price_null,
         count(*) FILTER (WHERE market_data__current_price__usd < 0) AS price_neg,
         count(*) FILTER (WHERE price_moving_avg_7d IS NULL) AS avg_null,
         count(*) FILTER (WHERE NOT (price_moving_avg_7d >= 0)) AS avg_neg,
         count(*) FILTER (WHERE market_data__total_volume__usd < 0) AS volume_neg
  FROM backfill GROUP BY report_date
), dupes AS (
  SELECT report_date, count(*) AS dupes FROM (
    SELECT id, report_date FROM backfill GROUP BY id, report_date HAVING count(*) > 1)
  GROUP BY report_date
), per_rule AS (
  SELECT d.report_date, 'raw_id_not_null' AS rule_name, CAST(coalesce(r.raw_id_null, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'raw_price_not_null' AS rule_name, CAST(coalesce(r.raw_price_null, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'raw_freshness' AS rule_name, CAST(CASE WHEN 56.5 > (SELECT CAST(argument AS DOUBLE) FROM quality_rules WHERE rule_name = 'raw_freshness') THEN 1 ELSE 0 END AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_id_not_null' AS rule_name, CAST(coalesce(f.id_null, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_date_not_null' AS rule_name, CAST(coalesce(f.date_null, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_price_not_null' AS rule_name, CAST(coalesce(f.price_null, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_price_min' AS rule_name, CAST(coalesce(f.price_neg, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_avg_not_null' AS rule_name, CAST(coalesce(f.avg_null, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_avg_expression' AS rule_name, CAST(coalesce(f.avg_neg, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_key_unique' AS rule_name, CAST(coalesce(u.dupes, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
  UNION ALL
  SELECT d.report_date, 'fact_volume_min' AS rule_name, CAST(coalesce(f.volume_neg, 0) AS BIGINT) AS failures
  FROM days d LEFT JOIN raw_c r ON r.report_date = d.report_date
  LEFT JOIN fact_c f ON f.report_date = d.report_date LEFT JOIN dupes u ON u.report_date = d.report_date
), st AS (
  SELECT p.report_date, p.rule_name, p.failures,
         CASE WHEN p.failures = 0 THEN 'pass' ELSE q.severity END AS status
  FROM per_rule p JOIN quality_rules q ON q.rule_name = p.rule_name
  WHERE q.enabled
)
SELECT report_date, rule_name, failures, status,
       NOT bool_or(status = 'error') OVER (PARTITION BY report_date) AS gate_ok
FROM st
