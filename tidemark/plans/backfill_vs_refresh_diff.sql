-- Averages where the day-by-day fact differs from the full-history fact.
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
), pairs AS (
  SELECT b.id, b.report_date, 'price' AS measure, b.price_moving_avg_7d AS capped_avg, f.price_moving_avg_7d AS full_avg
  FROM backfill b JOIN full_refresh f ON f.id = b.id AND f.report_date = b.report_date
  UNION ALL
  SELECT b.id, b.report_date, 'cap', b.cap_moving_avg_7d, f.cap_moving_avg_7d
  FROM backfill b JOIN full_refresh f ON f.id = b.id AND f.report_date = b.report_date
  UNION ALL
  SELECT b.id, b.report_date, 'volume', b.volume_moving_avg_7d, f.volume_moving_avg_7d
  FROM backfill b JOIN full_refresh f ON f.id = b.id AND f.report_date = b.report_date
)
SELECT * FROM pairs
WHERE (capped_avg IS NULL) <> (full_avg IS NULL)
   OR abs(capped_avg - full_avg) > 1e-9 * greatest(abs(capped_avg), abs(full_avg))
