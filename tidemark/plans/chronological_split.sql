-- Training rows in date order, ties by coin: first 80 percent train.
WITH features AS (
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY report_date) AS pos FROM staged
), fact AS (
  SELECT a.id, a.report_date,
         a.market_data__current_price__usd AS price, a.market_data__market_cap__usd AS cap,
         a.market_data__total_volume__usd AS volume,
         avg(b.market_data__current_price__usd) AS price_moving_avg_7d,
         avg(b.market_data__market_cap__usd) AS cap_moving_avg_7d,
         avg(b.market_data__total_volume__usd) AS volume_moving_avg_7d
  FROM numbered a
  JOIN numbered b
    ON b.id = a.id AND b.pos BETWEEN a.pos - 6 AND a.pos
   AND b.report_date >= a.report_date - INTERVAL 7 DAY
  GROUP BY ALL
), lagged AS (
  SELECT id AS coin_id, report_date, price, cap, volume,
         price_moving_avg_7d, cap_moving_avg_7d, volume_moving_avg_7d,
         lag(price, 1) OVER w AS lag_price_1d, lag(price, 7) OVER w AS lag_price_7d,
         lag(cap, 1) OVER w AS lag_cap_1d, lag(cap, 7) OVER w AS lag_cap_7d,
         lag(volume, 1) OVER w AS lag_volume_1d, lag(volume, 7) OVER w AS lag_volume_7d,
         lead(price) OVER w AS next_price
  FROM fact
  WINDOW w AS (PARTITION BY id ORDER BY report_date)
), scored AS (
  SELECT *,
         avg(CASE WHEN price - lag_price_1d > 0 THEN price - lag_price_1d ELSE 0 END) OVER w7 AS avg_gain,
         avg(CASE WHEN price - lag_price_1d < 0 THEN lag_price_1d - price ELSE 0 END) OVER w7 AS avg_loss
  FROM lagged
  WINDOW w7 AS (PARTITION BY coin_id ORDER BY report_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT coin_id, report_date,
       price, lag_price_1d, lag_price_7d, price_moving_avg_7d,
       cap, lag_cap_1d, lag_cap_7d, cap_moving_avg_7d,
       volume, lag_volume_1d, lag_volume_7d, volume_moving_avg_7d,
       (price - lag_price_1d) / nullif(lag_price_1d, 0) AS price_diff_1d,
       (price - lag_price_7d) / nullif(lag_price_7d, 0) AS price_diff_7d,
       (price - price_moving_avg_7d) / nullif(price_moving_avg_7d, 0) AS price_diff_avg_7d,
       (cap - lag_cap_1d) / nullif(lag_cap_1d, 0) AS cap_diff_1d,
       (cap - lag_cap_7d) / nullif(lag_cap_7d, 0) AS cap_diff_7d,
       (cap - cap_moving_avg_7d) / nullif(cap_moving_avg_7d, 0) AS cap_diff_avg_7d,
       (volume - lag_volume_1d) / nullif(lag_volume_1d, 0) AS volume_diff_1d,
       (volume - lag_volume_7d) / nullif(lag_volume_7d, 0) AS volume_diff_7d,
       (volume - volume_moving_avg_7d) / nullif(volume_moving_avg_7d, 0) AS volume_diff_avg_7d,
       CASE WHEN avg_loss = 0 THEN 100.0 ELSE 100.0 - 100.0 / (1 + avg_gain / avg_loss) END AS rsi_7d,
       CAST(CASE WHEN next_price > price THEN 1
                 WHEN next_price IS NULL THEN NULL
                 WHEN next_price < price THEN 0
                 ELSE -1 END AS INTEGER) AS target_direction
FROM scored
), training AS (
  SELECT * FROM features WHERE target_direction IS NOT NULL AND lag_price_7d IS NOT NULL AND target_direction <> -1
), split AS (
  SELECT *, CASE WHEN position <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM (
    SELECT *, row_number() OVER (ORDER BY report_date, coin_id) AS position, count(*) OVER () AS n FROM training)
)
SELECT coin_id, report_date, target_direction, position, split FROM split
