-- Median price by brand, model and age, and its share of the youngest age's median.
WITH live AS (
    SELECT brand, model, 2024 - year AS age, price_usd FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND brand IS NOT NULL AND year IS NOT NULL AND price_usd BETWEEN 500 AND 500000
), g AS (
    SELECT brand, model, age, count(*) AS listings, quantile_cont(price_usd::DOUBLE, 0.5) AS med
    FROM live GROUP BY ALL HAVING count(*) >= 3
)
SELECT brand, model, age::INTEGER AS age, listings, round(med, 0)::DECIMAL(12,0) AS median_price,
       round(round(med, 0) * 100 / first(med ORDER BY age) OVER (PARTITION BY brand, model), 1)::DECIMAL(7,1) AS retained_pct
FROM g
