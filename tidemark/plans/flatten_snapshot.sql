-- One flat row per accepted response; a field is NULL unless its JSON kind is right.
WITH ok AS (
  SELECT request_id, report_date,
         CASE WHEN status = 200
              AND coalesce(CASE WHEN json_valid(body)
                      THEN json_type(body) = 'OBJECT' AND len(json_keys(body)) > 0 END, false) THEN body END AS body
  FROM api_responses
)
SELECT request_id,
       CASE WHEN json_type(body, '$.id') = 'VARCHAR' THEN json_extract_string(body, '$.id') END AS id,
       CASE WHEN json_type(body, '$.symbol') = 'VARCHAR' THEN json_extract_string(body, '$.symbol') END AS symbol,
       CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS name,
       CASE WHEN json_type(body, '$.image.thumb') = 'VARCHAR' THEN json_extract_string(body, '$.image.thumb') END AS image__thumb,
       CASE WHEN json_type(body, '$.image.small') = 'VARCHAR' THEN json_extract_string(body, '$.image.small') END AS image__small,
       CASE WHEN json_type(body, '$.market_data.current_price.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.market_data.current_price.usd') AS DOUBLE) END AS market_data__current_price__usd,
       CASE WHEN json_type(body, '$.market_data.market_cap.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.market_data.market_cap.usd') AS DOUBLE) END AS market_data__market_cap__usd,
       CASE WHEN json_type(body, '$.market_data.total_volume.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.market_data.total_volume.usd') AS DOUBLE) END AS market_data__total_volume__usd,
       CASE WHEN json_type(body, '$.community_data.reddit_average_posts_48h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.community_data.reddit_average_posts_48h') AS DOUBLE) END
            AS community_data__reddit_average_posts_48h,
       CASE WHEN json_type(body, '$.community_data.reddit_average_comments_48h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.community_data.reddit_average_comments_48h') AS DOUBLE) END
            AS community_data__reddit_average_comments_48h,
       CASE WHEN json_type(body, '$.community_data.reddit_accounts_active_48h') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(body, '$.community_data.reddit_accounts_active_48h') AS DOUBLE) END
            AS community_data__reddit_accounts_active_48h,
       report_date
FROM ok WHERE body IS NOT NULL
