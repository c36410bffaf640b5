-- Live listings per segment and site below, within and above 10 % of the market mean.
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
), market AS (
    SELECT brand, model, year, round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS mkt
    FROM live
    WHERE price_usd BETWEEN 500 AND 500000 AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT l.brand, l.model, l.year, l.source_site, count(*) AS listings,
       count(*) FILTER (WHERE l.price_usd < m.mkt * 0.9) AS below_band,
       count(*) FILTER (WHERE l.price_usd BETWEEN m.mkt * 0.9 AND m.mkt * 1.1) AS within_band,
       count(*) FILTER (WHERE l.price_usd > m.mkt * 1.1) AS above_band
FROM live l JOIN market m ON l.brand = m.brand AND l.model = m.model AND l.year = m.year
GROUP BY ALL
