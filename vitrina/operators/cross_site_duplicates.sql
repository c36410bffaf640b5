-- Fingerprints of active listings seen on two or more sites.
SELECT dedup_hash, count(DISTINCT source_site) AS sites, count(*) AS listings,
       min(price_usd) AS min_price, max(price_usd) AS max_price,
       string_agg(source_url, ' ' ORDER BY source_url COLLATE "binary") AS urls
FROM silver_listings
WHERE is_active AND dedup_hash IS NOT NULL
GROUP BY dedup_hash
HAVING count(DISTINCT source_site) >= 2
