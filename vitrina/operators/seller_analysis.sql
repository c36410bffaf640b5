-- Per seller and site: stock, prices and position against the market mean.
WITH live AS (
    SELECT * FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL
      AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
), market AS (
    SELECT brand, model, year,
           round(sum(price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS avg_price
    FROM live
    WHERE price_usd BETWEEN 500 AND 500000
      AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
), agg AS (
    SELECT a.seller_name, a.source_site, count(*) AS total_listings,
           count(DISTINCT a.brand) AS marcas_distintas, count(DISTINCT a.model) AS modelos_distintos,
           round(sum(a.price_usd)::DOUBLE / count(*), 0)::DECIMAL(12,0) AS avg_price,
           min(a.price_usd) AS min_price, max(a.price_usd) AS max_price,
           round(avg(a.days_on_market::DOUBLE), 1)::DECIMAL(7,1) AS avg_days_on_market,
           round(avg((a.price_usd - coalesce(m.avg_price, a.price_usd))::DOUBLE), 0)::DECIMAL(12,0) AS vs_market_abs,
           round(avg(CASE WHEN m.avg_price > 0
                          THEN (a.price_usd - m.avg_price)::DOUBLE * 100 / m.avg_price::DOUBLE END), 1)::DECIMAL(7,1) AS vs_market_pct
    FROM live a LEFT JOIN market m ON a.brand = m.brand AND a.model = m.model AND a.year = m.year
    WHERE a.seller_name IS NOT NULL
    GROUP BY a.seller_name, a.source_site
)
SELECT *, CASE WHEN total_listings >= 5 THEN 'dealer' ELSE 'individual' END AS seller_type,
       CASE WHEN vs_market_pct > 10 THEN 'SOBRE_MERCADO' WHEN vs_market_pct < -10 THEN 'BAJO_MERCADO'
            ELSE 'EN_MERCADO' END AS pricing_signal
FROM agg
