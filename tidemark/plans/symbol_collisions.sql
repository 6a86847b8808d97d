-- Normalised symbols held by two or more coin ids.
WITH pairs AS (
  SELECT DISTINCT coin_id, lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM (
    SELECT id AS coin_id, symbol FROM price_loads WHERE id IS NOT NULL AND symbol IS NOT NULL
    UNION ALL SELECT coin_id, symbol FROM coin_registry)
)
SELECT symbol, count(*) AS coins, list_sort(list(coin_id)) AS coin_ids
FROM pairs GROUP BY symbol HAVING count(*) >= 2
