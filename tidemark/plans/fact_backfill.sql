-- Day-by-day fact over every staged day: each mean covers the row and up to six
-- previous rows of the coin dated no earlier than the row's date minus 7 days.
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY report_date) AS pos FROM staged
)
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
