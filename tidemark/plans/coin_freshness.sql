-- Each tracked coin's newest raw day and age at 2026-01-02 08:30 UTC.
WITH l AS (SELECT id, max(report_date) AS latest_date FROM price_loads WHERE id IS NOT NULL GROUP BY id),
a AS (
  SELECT r.coin_id, l.latest_date,
         (epoch_us(TIMESTAMPTZ '2026-01-02 08:30:00+00') - epoch_us(CAST(l.latest_date AS TIMESTAMP))) / 3600000000.0 AS age_hours
  FROM coin_registry r LEFT JOIN l ON l.id = r.coin_id WHERE r.tracked
)
SELECT coin_id, latest_date, age_hours, (age_hours IS NULL OR age_hours > 24) AS stale FROM a
