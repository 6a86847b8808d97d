-- Fact rows of 2025-12-31 computed from the staged rows of 2025-12-24 .. 2025-12-31 only.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), lookback AS (
  SELECT * FROM staged WHERE report_date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
), framed AS (
  SELECT id, symbol, name, image__small, report_date,
         market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
         avg(market_data__current_price__usd) OVER w AS price_moving_avg_7d,
         avg(market_data__market_cap__usd) OVER w AS cap_moving_avg_7d,
         avg(market_data__total_volume__usd) OVER w AS volume_moving_avg_7d
  FROM lookback
  WINDOW w AS (PARTITION BY id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT * FROM framed WHERE report_date = DATE '2025-12-31'
