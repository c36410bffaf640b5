-- Newest bronze row per advert URL (latest scraped_at, then larger id).
SELECT source_url, id, scraped_at
FROM bronze_listings
QUALIFY row_number() OVER (PARTITION BY source_url ORDER BY scraped_at DESC, id DESC) = 1
