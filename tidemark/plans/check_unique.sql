-- Coin-day keys stored more than once.
SELECT id, report_date, count(*) AS occurrences, count(DISTINCT row_id) AS distinct_rows,
       count(DISTINCT load_id) AS distinct_loads
FROM price_loads GROUP BY id, report_date HAVING count(*) > 1
