-- Active listings with their distance from the segment market mean.
WITH market AS (
    SELECT brand, model, year,
           round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS avg_price
    FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL
      AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND price_usd BETWEEN 500 AND 500000
      AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT s.listing_id, s.source_site, s.brand, s.model, s.year, s.price_usd, s.days_on_market, s.source_url,
       m.avg_price AS market_avg_price,
       round((s.price_usd - m.avg_price)::DOUBLE * 100 / nullif(m.avg_price, 0)::DOUBLE, 1)::DECIMAL(7,1) AS pct_vs_market
FROM silver_listings s LEFT JOIN market m ON s.brand = m.brand AND s.model = m.model AND s.year = m.year
WHERE s.is_active
