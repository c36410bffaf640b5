-- Site mean price per segment against the market mean, with a signal.
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL
      AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
), market AS (
    SELECT brand, model, year, count(*) AS n,
           round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS avg_price
    FROM live
    WHERE price_usd BETWEEN 500 AND 500000
      AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
), site AS (
    SELECT brand, model, year, source_site, count(*) AS listing_count,
           round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS avg_price,
           min(price_usd) AS min_price, max(price_usd) AS max_price,
           round(avg(days_on_market::DOUBLE), 1)::DECIMAL(7,1) AS avg_days_market
    FROM live
    WHERE brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
)
SELECT s.brand, s.model, s.year, s.source_site, s.listing_count, s.avg_price, s.min_price, s.max_price,
       s.avg_days_market, m.avg_price AS market_avg_price, m.n AS market_total_listings,
       (s.avg_price - m.avg_price)::DECIMAL(12,0) AS vs_market_abs,
       round((s.avg_price - m.avg_price)::DOUBLE * 100 / m.avg_price::DOUBLE, 1)::DECIMAL(7,1) AS vs_market_pct,
       CASE WHEN s.avg_price > m.avg_price * 1.10 THEN 'SOBRE_MERCADO'
            WHEN s.avg_price < m.avg_price * 0.90 THEN 'BAJO_MERCADO'
            ELSE 'EN_MERCADO' END AS pricing_signal
FROM site s JOIN market m ON s.brand = m.brand AND s.model = m.model AND s.year = m.year
