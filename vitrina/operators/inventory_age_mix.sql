-- Live listings per site by whole days since first seen as of 2024-03-11 UTC
-- (bands 0-7, 8-30, 31-60, 61+): count, share of the site's live listings and
-- interpolated median price.
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
), aged AS (
    SELECT source_site, price_usd,
           trunc((epoch_us(TIMESTAMPTZ '2024-03-11 00:00:00+00') - epoch_us(first_seen_at)) / 86400000000) AS age
    FROM live
), g AS (
    SELECT source_site,
           CASE WHEN age <= 7 THEN '0-7' WHEN age <= 30 THEN '8-30' WHEN age <= 60 THEN '31-60' ELSE '61+' END AS age_band,
           count(*) AS listings,
           quantile_cont(price_usd::DOUBLE, 0.5) AS med
    FROM aged
    GROUP BY ALL
)
SELECT source_site, age_band, listings,
       round(listings::DOUBLE * 100 / sum(listings) OVER (PARTITION BY source_site), 1) AS share_pct,
       round(med, 0)::DECIMAL(12,0) AS median_price
FROM g
