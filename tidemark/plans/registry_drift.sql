-- Loaded ids missing from the registry, and tracked coins never loaded.
SELECT 'unregistered' AS kind, id AS coin_id, count(*) AS raw_rows
FROM price_loads p WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coin_registry r WHERE r.coin_id = p.id)
GROUP BY id
UNION ALL
SELECT 'never_loaded', coin_id, CAST(0 AS BIGINT)
FROM coin_registry r WHERE tracked AND NOT EXISTS (SELECT 1 FROM price_loads p WHERE p.id = r.coin_id)
