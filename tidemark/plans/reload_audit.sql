-- Coin-days loaded more than once and whether their prices disagree.
WITH staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, report_date
                                 ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
    FROM price_loads WHERE id IS NOT NULL) WHERE rn = 1
), g AS (
  SELECT id, report_date, count(*) AS n, count(DISTINCT row_id) AS loads,
         min(market_data__current_price__usd) AS min_price, max(market_data__current_price__usd) AS max_price
  FROM price_loads WHERE id IS NOT NULL GROUP BY id, report_date HAVING count(*) >= 2
)
SELECT g.id, g.report_date, g.loads, g.n - g.loads AS exact_repeats, g.min_price, g.max_price,
       s.market_data__current_price__usd AS kept_price, coalesce(g.min_price < g.max_price, false) AS disagree
FROM g JOIN staged s ON s.id = g.id AND s.report_date = g.report_date
