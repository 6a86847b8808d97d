-- Every row failing an enabled row-level rule of the declared set.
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
), rules AS (SELECT * FROM quality_rules WHERE enabled), raw_fail AS (
  SELECT r.rule_name, r.table_name, r.severity, p.id, p.report_date, p.row_id,
         CASE r.column_name WHEN 'market_data__current_price__usd' THEN p.market_data__current_price__usd END AS value
  FROM price_loads p JOIN rules r ON r.table_name = 'price_loads'
  WHERE (r.rule_name = 'raw_id_not_null' AND p.id IS NULL)
     OR (r.rule_name = 'raw_price_not_null' AND p.market_data__current_price__usd IS NULL)
), fact_fail AS (
  SELECT r.rule_name, r.table_name, r.severity, f.id, f.report_date, CAST(NULL AS VARCHAR) AS row_id,
         CASE r.column_name WHEN 'market_data__current_price__usd' THEN f.market_data__current_price__usd
                            WHEN 'price_moving_avg_7d' THEN f.price_moving_avg_7d
                            WHEN 'market_data__total_volume__usd' THEN f.market_data__total_volume__usd END AS value
  FROM backfill f JOIN rules r ON r.table_name = 'price_fact'
  WHERE (r.rule_name = 'fact_id_not_null' AND f.id IS NULL)
     OR (r.rule_name = 'fact_date_not_null' AND f.report_date IS NULL)
     OR (r.rule_name = 'fact_price_not_null' AND f.market_data__current_price__usd IS NULL)
     OR (r.rule_name = 'fact_price_min' AND f.market_data__current_price__usd < 0)
     OR (r.rule_name = 'fact_avg_not_null' AND f.price_moving_avg_7d IS NULL)
     OR (r.rule_name = 'fact_avg_expression' AND NOT (f.price_moving_avg_7d >= 0))
     OR (r.rule_name = 'fact_volume_min' AND f.market_data__total_volume__usd < 0)
)
SELECT * FROM raw_fail UNION ALL SELECT * FROM fact_fail
