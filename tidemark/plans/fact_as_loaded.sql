-- Fact rows each successful run wrote, seeing only rows loaded before it ended.
WITH runs AS (
  SELECT logical_date - 1 AS target_date, ended_at AS cutoff, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY logical_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM daily_runs WHERE state = 'success') WHERE rn = 1
), visible AS (
  SELECT r.target_date, r.run_id, p.*
  FROM runs r JOIN price_loads p
    ON p.report_date BETWEEN r.target_date - 7 AND r.target_date AND p.loaded_at <= r.cutoff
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
       price_moving_avg_7d, cap_moving_avg_7d, volume_moving_avg_7d, run_id FROM framed WHERE report_date = target_date
