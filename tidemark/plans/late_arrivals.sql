-- Raw rows loaded after the successful run due to include them.
WITH due AS (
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
)
SELECT * FROM late
