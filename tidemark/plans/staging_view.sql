-- Every raw row and column.
SELECT * FROM price_loads
