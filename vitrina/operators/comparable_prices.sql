-- Median price of the five comparable live listings nearest in mileage, by comparing all of a model.
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND last_seen_at >= TIMESTAMP '2024-03-04' AND price_usd BETWEEN 500 AND 500000
      AND brand IS NOT NULL AND year IS NOT NULL AND mileage_km IS NOT NULL
), near AS (
    SELECT a.listing_id, b.price_usd AS price
    FROM live a JOIN live b ON a.brand = b.brand AND a.model = b.model AND abs(a.year - b.year) <= 1 AND a.listing_id <> b.listing_id
    QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY abs(a.mileage_km - b.mileage_km), b.listing_id) <= 5
), medians AS (
    SELECT listing_id, count(*) AS n, quantile_cont(price::DECIMAL(14,4), 0.5) AS m FROM near GROUP BY listing_id
)
SELECT live.listing_id, price_usd, coalesce(n, 0)::INT AS comparables, round(m, 2)::DECIMAL(12,2) AS comparable_price,
       round(100 * (price_usd - m)::DOUBLE / m::DOUBLE, 1)::DECIMAL(9,1) AS vs_comparable_pct
FROM live LEFT JOIN medians USING (listing_id)
