-- Final fact of the streamed schedule: each day D as of the last load time of any row dated D.
WITH targets AS (
  SELECT report_date AS target_date, max(loaded_at) AS cutoff FROM price_loads GROUP BY report_date
), visible AS (
  SELECT t.target_date, p.*
  FROM targets t JOIN price_loads p
    ON p.report_date BETWEEN t.target_date - 7 AND t.target_date AND p.loaded_at <= t.cutoff
  WHERE p.id IS NOT NULL
), newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY target_date, id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM visible) WHERE rn = 1
), framed AS (
  SELECT *, avg(market_data__current_price__usd) OVER w AS price_moving_avg_7d,
         avg(market_data__market_cap__usd) OVER w AS cap_moving_avg_7d,
         avg(market_data__total_volume__usd) OVER w AS volume_moving_avg_7d
  FROM newest
  WINDOW w AS (PARTITION BY target_date, id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT id, symbol, name, image__small, report_date,
       market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
       price_moving_avg_7d, cap_moving_avg_7d, volume_moving_avg_7d
FROM framed WHERE report_date = target_date
