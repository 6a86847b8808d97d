WITH staged AS (
    SELECT id, report_date, market_data__current_price__usd AS price, market_data__market_cap__usd AS cap
    FROM price_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, report_date ORDER BY loaded_at DESC, load_id DESC, row_id DESC) = 1
),
days AS (
    SELECT t.report_date, count(*) AS members,
        count(*) FILTER (WHERE t.price > y.price) AS advancers,
        count(*) FILTER (WHERE t.price < y.price) AS decliners,
        sum(t.price / y.price * y.cap) / sum(y.cap) AS growth
    FROM staged t JOIN staged y ON y.id = t.id AND y.report_date = t.report_date - 1
    WHERE t.price > 0 AND y.price > 0 AND y.cap > 0
    GROUP BY t.report_date
)
SELECT *, 100 * exp(sum(ln(growth)) OVER (ORDER BY report_date)) AS index_value
FROM days
