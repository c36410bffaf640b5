-- Sellers (trimmed, lower-cased) live on two or more sites.
WITH s AS (
    SELECT lower(regexp_replace(seller_name, '^[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS seller_key, source_site, count(*) AS n
    FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND seller_name IS NOT NULL
    GROUP BY ALL
)
SELECT seller_key, count(*) AS sites, sum(n)::BIGINT AS listings,
       string_agg(source_site || '=' || n, ',' ORDER BY source_site COLLATE "binary") AS per_site
FROM s GROUP BY seller_key HAVING count(*) >= 2
