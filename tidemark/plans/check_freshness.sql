-- Newest raw report date and its age at 2026-01-02 08:30 UTC.
WITH l AS (SELECT max(report_date) AS latest_date FROM price_loads)
SELECT latest_date,
       (epoch_us(TIMESTAMPTZ '2026-01-02 08:30:00+00') - epoch_us(CAST(latest_date AS TIMESTAMP))) / 3600000000.0 AS age_hours,
       CASE WHEN (epoch_us(TIMESTAMPTZ '2026-01-02 08:30:00+00') - epoch_us(CAST(latest_date AS TIMESTAMP))) / 3600000000.0 > 24
            THEN 'warn' ELSE 'pass' END AS status
FROM l
