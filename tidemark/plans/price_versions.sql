WITH moments AS (
    SELECT * FROM price_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, report_date, loaded_at ORDER BY load_id DESC, row_id DESC) = 1
),
begins AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY id, report_date ORDER BY loaded_at)
    QUALIFY row_number() OVER w = 1
        OR lag(market_data__current_price__usd) OVER w IS DISTINCT FROM market_data__current_price__usd
        OR lag(market_data__market_cap__usd) OVER w IS DISTINCT FROM market_data__market_cap__usd
        OR lag(market_data__total_volume__usd) OVER w IS DISTINCT FROM market_data__total_volume__usd
)
SELECT id, report_date, CAST(row_number() OVER w AS INTEGER) AS version,
    market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
    loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to, load_id
FROM begins
WINDOW w AS (PARTITION BY id, report_date ORDER BY loaded_at)
