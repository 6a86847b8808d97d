-- The enabled expression rules on their own, with their own gate.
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
), raw_counts AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS raw_id_null,
         count(*) FILTER (WHERE market_data__current_price__usd IS NULL) AS raw_price_null,
         max(report_date) AS raw_latest
  FROM price_loads
), fact_counts AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id_null,
         count(*) FILTER (WHERE report_date IS NULL) AS date_null,
         count(*) FILTER (WHERE market_data__current_price__usd IS NULL) AS price_null,
         count(*) FILTER (WHERE market_data__current_price__usd < 0) AS price_neg,
         count(*) FILTER (WHERE price_moving_avg_7d IS NULL) AS avg_null,
         count(*) FILTER (WHERE NOT (price_moving_avg_7d >= 0)) AS avg_neg,
         count(*) FILTER (WHERE market_data__total_volume__usd < 0) AS volume_neg
  FROM backfill
), fact_dupes AS (
  SELECT count(*) AS dupes FROM (SELECT id, report_date FROM backfill GROUP BY ALL HAVING count(*) > 1)
), failures AS (
  SELECT r.rule_name, r.table_name, r.column_name, r.severity,
         CAST(CASE r.rule_name
           WHEN 'raw_id_not_null' THEN raw_id_null
           WHEN 'raw_price_not_null' THEN raw_price_null
           WHEN 'raw_freshness' THEN CASE WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 08:30:00+00') - epoch_us(CAST(raw_latest AS TIMESTAMP))) / 3600000000.0
                                            > CAST(r.argument AS DOUBLE) THEN 1 ELSE 0 END
           WHEN 'fact_id_not_null' THEN id_null
           WHEN 'fact_date_not_null' THEN date_null
           WHEN 'fact_price_not_null' THEN price_null
           WHEN 'fact_price_min' THEN price_neg
           WHEN 'fact_avg_not_null' THEN avg_null
           WHEN 'fact_avg_expression' THEN avg_neg
           WHEN 'fact_key_unique' THEN dupes
           WHEN 'fact_volume_min' THEN volume_neg END AS BIGINT) AS failures
  FROM quality_rules r, raw_counts, fact_counts, fact_dupes
  WHERE r.enabled
), st AS (
  SELECT f.*, CASE WHEN f.failures = 0 THEN 'pass' ELSE f.severity END AS status
  FROM failures f JOIN quality_rules r USING (rule_name)
  WHERE r.check_kind = 'expression'
)
SELECT rule_name, table_name, column_name, severity, failures, status,
       NOT bool_or(status = 'error') OVER () AS gate_ok
FROM st
