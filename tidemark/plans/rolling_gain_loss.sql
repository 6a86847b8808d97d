-- 7-row mean price gain and loss per coin over the day-by-day fact.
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
), d AS (
  SELECT id, report_date,
         market_data__current_price__usd - lag(market_data__current_price__usd) OVER (PARTITION BY id ORDER BY report_date) AS delta
  FROM backfill
), g AS (
  SELECT id, report_date,
         avg(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER w AS avg_gain,
         avg(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w AS avg_loss
  FROM d
  WINDOW w AS (PARTITION BY id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT id AS coin_id, report_date, avg_gain, avg_loss FROM g
