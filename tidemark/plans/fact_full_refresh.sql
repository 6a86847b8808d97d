-- Fact from all history: uncapped trailing 7-row means over the staged rows.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
)
SELECT id, symbol, name, image__small, report_date,
       market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
       avg(market_data__current_price__usd) OVER w AS price_moving_avg_7d,
       avg(market_data__market_cap__usd) OVER w AS cap_moving_avg_7d,
       avg(market_data__total_volume__usd) OVER w AS volume_moving_avg_7d
FROM staged
WINDOW w AS (PARTITION BY id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
