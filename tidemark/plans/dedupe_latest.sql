-- Newest loaded raw row per (id, report_date); NULL ids left out.
SELECT id, symbol, name, image__thumb, image__small,
       market_data__current_price__usd, market_data__market_cap__usd, market_data__total_volume__usd,
       community_data__reddit_average_posts_48h, community_data__reddit_average_comments_48h,
       community_data__reddit_accounts_active_48h, report_date, load_id, row_id, loaded_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id, report_date
                               ORDER BY loaded_at DESC, load_id DESC, row_id DESC) AS rn
  FROM price_loads WHERE id IS NOT NULL
) WHERE rn = 1
