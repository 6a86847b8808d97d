-- Price, cap and volume one and seven rows back over the day-by-day fact.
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
)
SELECT id AS coin_id, report_date,
       lag(market_data__current_price__usd, 1) OVER w AS lag_price_1d, lag(market_data__current_price__usd, 7) OVER w AS lag_price_7d,
       lag(market_data__market_cap__usd, 1) OVER w AS lag_cap_1d, lag(market_data__market_cap__usd, 7) OVER w AS lag_cap_7d,
       lag(market_data__total_volume__usd, 1) OVER w AS lag_volume_1d, lag(market_data__total_volume__usd, 7) OVER w AS lag_volume_7d
FROM backfill
WINDOW w AS (PARTITION BY id ORDER BY report_date)
