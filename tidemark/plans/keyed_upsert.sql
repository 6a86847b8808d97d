-- A stored full refresh after merging the day-by-day rows of 2025-12-02 .. 2025-12-31.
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
), full_refresh AS (
  SELECT id, symbol, name, image__small, report_date,
         market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
         avg(market_data__current_price__usd) OVER w AS price_moving_avg_7d,
         avg(market_data__market_cap__usd) OVER w AS cap_moving_avg_7d,
         avg(market_data__total_volume__usd) OVER w AS volume_moving_avg_7d
  FROM staged
  WINDOW w AS (PARTITION BY id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), batch AS (
  SELECT * FROM backfill WHERE report_date BETWEEN DATE '2025-12-02' AND DATE '2025-12-31'
)
SELECT id, symbol, name, image__small, report_date,
       market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
       price_moving_avg_7d, cap_moving_avg_7d, volume_moving_avg_7d FROM full_refresh f
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = f.id AND b.report_date = f.report_date)
UNION ALL
SELECT id, symbol, name, image__small, report_date,
       market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
       price_moving_avg_7d, cap_moving_avg_7d, volume_moving_avg_7d FROM batch
