-- A stored full refresh after merging day 2025-12-31 without image__small and with reddit_posts_48h.
WITH staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), full_refresh AS (
  SELECT id, symbol, name, image__small, report_date,
         market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
         avg(market_data__current_price__usd) OVER w AS price_moving_avg_7d,
         avg(market_data__market_cap__usd) OVER w AS cap_moving_avg_7d,
         avg(market_data__total_volume__usd) OVER w AS volume_moving_avg_7d
  FROM staged
  WINDOW w AS (PARTITION BY id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), lookback AS (
  SELECT * FROM staged WHERE report_date BETWEEN DATE '2025-12-24' AND DATE '2025-12-31'
), framed AS (
  SELECT *, avg(market_data__current_price__usd) OVER w AS price_moving_avg_7d,
         avg(market_data__market_cap__usd) OVER w AS cap_moving_avg_7d,
         avg(market_data__total_volume__usd) OVER w AS volume_moving_avg_7d
  FROM lookback
  WINDOW w AS (PARTITION BY id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
), batch AS (
  SELECT * FROM framed WHERE report_date = DATE '2025-12-31'
)
SELECT id, symbol, name, image__small, report_date,
       market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
       price_moving_avg_7d, cap_moving_avg_7d, volume_moving_avg_7d, CAST(NULL AS DOUBLE) AS reddit_posts_48h FROM full_refresh f
WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.id = f.id AND b.report_date = f.report_date)
UNION ALL
SELECT id, symbol, name, CAST(NULL AS VARCHAR) AS image__small, report_date,
       market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
       price_moving_avg_7d, cap_moving_avg_7d, volume_moving_avg_7d,
       community_data__reddit_average_posts_48h AS reddit_posts_48h
FROM batch
