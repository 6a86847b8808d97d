-- The newest accepted response of each tracked coin and day, with day-by-day averages.
WITH ok AS (
  SELECT request_id, requested_at, report_date,
         CASE WHEN status = 200
              AND coalesce(CASE WHEN json_valid(body)
                      THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false) THEN body END AS body
  FROM api_responses
  WHERE coin IN (SELECT coin_id FROM coin_registry WHERE tracked)
), flat AS (
  SELECT request_id, requested_at, report_date,
         CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS id,
         CASE WHEN json_type(body, '$.symbol') = 'VARCHAR' THEN json_extract_string(body, '$.symbol') END AS symbol,
         CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
         CASE WHEN json_type(body, '$.image.small') = 'VARCHAR' THEN json_extract_string(body, '$.image.small') END AS image__small,
         CASE WHEN json_type(body, '$.market_data.current_price.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.market_data.current_price.usd') AS DOUBLE) END AS price,
         CASE WHEN json_type(body, '$.market_data.market_cap.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.market_data.market_cap.usd') AS DOUBLE) END AS cap,
         CASE WHEN json_type(body, '$.market_data.total_volume.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.market_data.total_volume.usd') AS DOUBLE) END AS volume
  FROM ok WHERE body IS NOT NULL
), staged AS (
  SELECT * FROM flat WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, report_date ORDER BY requested_at DESC, request_id DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY report_date) AS pos FROM staged
)
SELECT a.id, a.symbol, a.name, a.image__small, a.report_date,
       a.price AS market_data__current_price__usd, a.cap AS market_data__market_cap__usd, a.volume AS market_data__total_volume__usd,
       avg(b.price) AS price_moving_avg_7d, avg(b.cap) AS cap_moving_avg_7d, avg(b.volume) AS volume_moving_avg_7d,
       a.request_id
FROM numbered a
JOIN numbered b
  ON b.id = a.id AND b.pos BETWEEN a.pos - 6 AND a.pos
 AND b.report_date >= a.report_date - INTERVAL 7 DAY
GROUP BY ALL
