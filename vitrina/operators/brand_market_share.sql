-- Share of live listings per brand on each site and over all sites (null site).
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
), per_site AS (
    SELECT source_site, brand, count(*) AS listings FROM live GROUP BY ALL
), overall AS (
    SELECT NULL::VARCHAR AS source_site, brand, count(*) AS listings FROM live GROUP BY brand
)
SELECT source_site, brand, listings,
       round(100.0 * listings / (SELECT count(*) FROM live l WHERE l.source_site = per_site.source_site), 2) AS share_pct
FROM per_site
UNION ALL
SELECT source_site, brand, listings, round(100.0 * listings / (SELECT count(*) FROM live), 2) FROM overall
