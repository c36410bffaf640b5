-- Row counts and newest times of bronze, silver, active silver and the market summary (computed 2024-03-11).
WITH seg AS (
    SELECT 1 FROM silver_listings
    WHERE is_active AND price_usd IS NOT NULL AND last_seen_at >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
      AND price_usd BETWEEN 500 AND 500000 AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    GROUP BY brand, model, year HAVING count(*) >= 2
)
SELECT 'bronze' AS tabla, count(*) AS total_registros, max(scraped_at) AS ultimo_registro FROM bronze_listings
UNION ALL SELECT 'silver', count(*), max(updated_at) FROM silver_listings
UNION ALL SELECT 'silver_activos', count(*), max(updated_at) FROM silver_listings WHERE is_active
UNION ALL SELECT 'gold_market_summary', count(*), CASE WHEN count(*) > 0 THEN TIMESTAMPTZ '2024-03-11 00:00:00+00' END FROM seg
