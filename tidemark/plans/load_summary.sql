-- Per load: rows, distinct rows, coins and spans.
SELECT load_id, count(*) AS row_count, count(DISTINCT row_id) AS distinct_rows, count(DISTINCT id) AS coins,
       min(report_date) AS min_report_date, max(report_date) AS max_report_date,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM price_loads GROUP BY load_id
