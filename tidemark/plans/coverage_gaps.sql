-- Runs of missing days between each coin's first and last staged day.
WITH staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), n AS (
  SELECT id, report_date, lead(report_date) OVER (PARTITION BY id ORDER BY report_date) AS nxt FROM staged
)
SELECT id, CAST(report_date + 1 AS DATE) AS gap_start, CAST(nxt - 1 AS DATE) AS gap_end,
       CAST(nxt - report_date - 1 AS INTEGER) AS gap_days
FROM n WHERE nxt - report_date > 1
