-- Listings per site inside each reported market segment.
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL
      AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND price_usd BETWEEN 500 AND 500000
      AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
), seg AS (
    SELECT brand, model, year FROM live GROUP BY ALL HAVING count(*) >= 2
)
SELECT l.brand, l.model, l.year, l.source_site, count(*) AS listings
FROM live l JOIN seg s ON l.brand = s.brand AND l.model = s.model AND l.year = s.year
GROUP BY ALL
