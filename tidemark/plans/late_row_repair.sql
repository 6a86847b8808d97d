-- Fact rows reached by late staged rows (dated d .. d + 7), with day-by-day values.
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
), due AS (
  SELECT logical_date - 1 AS report_date, run_id, ended_at FROM (
    SELECT *, row_number() OVER (PARTITION BY logical_date ORDER BY started_at DESC, run_id DESC) AS rn
    FROM daily_runs WHERE state = 'success') WHERE rn = 1
), raw_rows AS (
  SELECT DISTINCT ON (row_id) row_id, id, report_date, loaded_at FROM price_loads
), late AS (
  SELECT r.row_id, r.id, r.report_date, r.loaded_at, d.run_id AS due_run_id,
         (epoch_us(r.loaded_at) - epoch_us(d.ended_at)) / 3600000000.0 AS delay_hours
  FROM raw_rows r LEFT JOIN due d ON d.report_date = r.report_date
  WHERE d.run_id IS NULL OR r.loaded_at > d.ended_at
), late_staged AS (
  SELECT s.id, s.report_date AS d FROM staged s WHERE s.row_id IN (SELECT row_id FROM late)
), affected AS (
  SELECT b.id, b.report_date, min(l.d) AS first_late_date
  FROM backfill b JOIN late_staged l ON l.id = b.id AND b.report_date BETWEEN l.d AND l.d + 7
  GROUP BY b.id, b.report_date
)
SELECT b.id, b.symbol, b.name, b.image__small, b.report_date,
       b.market_data__current_price__usd, b.market_data__market_cap__usd, b.market_data__total_volume__usd,
       b.price_moving_avg_7d, b.cap_moving_avg_7d, b.volume_moving_avg_7d, a.first_late_date
FROM backfill b JOIN affected a ON a.id = b.id AND a.report_date = b.report_date
